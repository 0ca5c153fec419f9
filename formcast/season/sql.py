"""DuckDB SQL reference implementations of the season queries, used for comparison in tests."""

from formcast.functions.dates import MONTHS
from formcast.functions.sql import SPACE, SPACE_CHARACTERS, iso_date, number, strip

_TOKEN = rf"\(([0-9]{{1,2}}){SPACE}*([A-Za-z]{{3}})\)"
_UNMARKED = (
    f"regexp_replace(entry_text, '{SPACE}*-{SPACE}*COMPLETED{SPACE}*$', '', 'i')"
)
_RACE_NAME = strip(f"regexp_replace({_UNMARKED}, '{SPACE}*{_TOKEN}{SPACE}*', '', 'g')")
_TITLE_KEY = (
    "trim(regexp_replace(lower(split_part(race_name, ' - ', 1)),"
    f" '[{SPACE_CHARACTERS}-]+', ' ', 'g'))"
)


def _build_form_ctes(prefix: str, results_table: str) -> str:
    """Build the ``<prefix>_results`` and ``<prefix>_form`` CTEs over a season results table."""
    return f"""
{prefix}_results AS (
    SELECT league_id, driver_name,
           row_number() OVER (PARTITION BY league_id, driver_name
                              ORDER BY {iso_date("r.race_date")} DESC NULLS LAST,
                                       race_name NULLS LAST, finish_position NULLS LAST)::INT
               AS recency,
           race_name, ({iso_date("r.race_date")})::TIMESTAMP AS race_date, finish_position
    FROM {results_table} r WHERE driver_name IS NOT NULL
    QUALIFY recency <= 5
),
{prefix}_form AS (
    SELECT roster.*, coalesce(kept, 0)::INT AS result_count, coalesce(score, 0) AS form,
           rank() OVER (PARTITION BY league_id ORDER BY coalesce(score, 0) DESC)::INT AS form_rank
    FROM roster LEFT JOIN (
        SELECT league_id, driver_name, count(*) AS kept,
               CASE WHEN bool_or(finish_position IS NOT NULL AND place IS NULL) THEN 0
                    ELSE avg(coalesce(greatest(26 - trunc(place), 0), 0)) END AS score
        FROM (SELECT *, {number("finish_position")} AS place FROM {prefix}_results)
        GROUP BY league_id, driver_name
    ) USING (league_id, driver_name)
)"""


# Shared CTEs for a WITH clause. Only the CTEs that a query references are evaluated.
SEASON_STEPS = f"""
calendar AS (
    SELECT calendar_id, league_id, {_RACE_NAME} AS race_name,
           try(make_date(
               2025,
               list_position({list(MONTHS)}, lower(regexp_extract(entry_text, '{_TOKEN}', 2))),
               try_cast(regexp_extract(entry_text, '{_TOKEN}', 1) AS INT))) AS race_date,
           contains(upper(entry_text), 'COMPLETED') AS completed
    FROM race_calendar
),
open_races AS (
    SELECT * EXCLUDE (completed) FROM calendar
    WHERE NOT completed AND coalesce(race_date >= DATE '2025-10-01', true)
),
finished AS (
    SELECT league_id, lower({strip("race_name")}) AS race_key, count(*) AS result_rows
    FROM season_results WHERE race_name IS NOT NULL GROUP BY ALL
),
remaining AS (
    SELECT c.*, row_number() OVER (PARTITION BY c.league_id ORDER BY calendar_id)::INT
                    AS remaining_order
    FROM open_races c
    ANTI JOIN finished f ON f.league_id = c.league_id AND f.race_key = lower(c.race_name)
),
roster_names AS (SELECT DISTINCT league_id, driver_name, true AS listed FROM roster),
aliases AS (SELECT DISTINCT league_id, alias_name, driver_name AS target FROM driver_aliases),
matched_results AS (
    SELECT r.*,
           CASE WHEN listed THEN r.driver_name ELSE coalesce(target, r.driver_name) END
               AS canonical_name,
           CASE WHEN listed THEN 'roster' WHEN target IS NOT NULL THEN 'alias' ELSE 'none' END
               AS matched_by
    FROM season_results r
    LEFT JOIN roster_names n ON n.league_id = r.league_id AND n.driver_name = r.driver_name
    LEFT JOIN aliases a ON a.league_id = r.league_id AND a.alias_name = r.driver_name
),
renamed_results AS (SELECT * REPLACE (canonical_name AS driver_name) FROM matched_results),
scale AS (
    SELECT unnest(range(1, 11)) AS place, unnest([25, 18, 15, 12, 10, 8, 6, 4, 2, 1]) AS worth
),
awarded AS (
    SELECT league_id, driver_name, race_name, {number("r.finish_position")} AS finish_position,
           coalesce(worth, 0) AS place_points, coalesce(fastest_lap <> '', false)::INT AS lap_bonus,
           place_points + lap_bonus AS points
    FROM (FROM renamed_results SEMI JOIN roster_names USING (league_id, driver_name)) r
    LEFT JOIN scale ON place = trunc({number("r.finish_position")})
),
standings AS (
    SELECT roster_id, league_id, driver_name, team_name, coalesce(won, 0)::BIGINT AS points,
           row_number() OVER (PARTITION BY league_id ORDER BY coalesce(won, 0) DESC, roster_id)::INT
               AS standing
    FROM roster
    LEFT JOIN (SELECT league_id, driver_name, sum(points) AS won FROM awarded GROUP BY ALL)
        USING (league_id, driver_name)
),
{_build_form_ctes("plain", "season_results")},
team_figures AS (
    SELECT *, if(team_name IS NULL, 0, avg(form) OVER team) AS team_mean,
           if(team_name IS NULL, 0, coalesce(stddev_samp(form) OVER team, 0)) AS team_std
    FROM plain_form WINDOW team AS (PARTITION BY league_id, team_name)
),
team_form AS (
    SELECT *, rank() OVER (PARTITION BY league_id ORDER BY round(team_mean, 9) DESC)::INT
                  AS team_rank
    FROM team_figures
),
grids AS (
    SELECT calendar_id, roster_id, driver_id, default_grid,
           coalesce(grid_slot, default_grid) AS grid, grid_slot IS NOT NULL AS overridden
    FROM race_calendar
    JOIN (SELECT *, row_number() OVER (PARTITION BY league_id ORDER BY roster_id)::INT
                        AS default_grid FROM roster) USING (league_id)
    LEFT JOIN (SELECT DISTINCT * FROM grid_overrides) USING (calendar_id, driver_id)
),
serving AS (
    SELECT calendar_id, roster_id, league_id, grid::DOUBLE AS grid,
           grid::DOUBLE AS qual_position_avg, form AS points_moving_avg, 0::DOUBLE AS circuit_wins,
           0::DOUBLE AS win_rate_5, 0::DOUBLE AS podium_rate_5, 0::DOUBLE AS avg_position_5,
           0::DOUBLE AS grid_to_position_gap, form AS points_championship,
           form_rank::DOUBLE AS position_championship, team_mean AS constructor_points_mean,
           team_std AS constructor_points_std, team_rank::DOUBLE AS constructor_position_mean,
           0::DOUBLE AS constructor_wins, nationality, 'Unknown' AS nationality_constructor,
           'Unknown' AS country
    FROM grids JOIN team_form USING (roster_id)
)"""

SEASON_CALENDAR = f"""
WITH {SEASON_STEPS}
SELECT *, CASE WHEN completed THEN 'Completed'
               WHEN race_date >= DATE '2025-10-01' THEN 'Upcoming' ELSE 'Next' END AS status
FROM calendar
"""

COMPLETED_RACES = f"WITH {SEASON_STEPS} SELECT * FROM finished"
REMAINING_RACES = f"WITH {SEASON_STEPS} SELECT * FROM remaining"
RECENT_RESULTS = f"WITH {SEASON_STEPS} SELECT * FROM plain_results"
STARTING_GRID = f"WITH {SEASON_STEPS} SELECT * FROM grids"
SERVING_FEATURES = f"WITH {SEASON_STEPS} SELECT * FROM serving"
AWARD_POINTS = f"WITH {SEASON_STEPS} SELECT * FROM awarded"
SEASON_DRIVER_STANDINGS = f"WITH {SEASON_STEPS} SELECT * FROM standings"

REMAINING_RACES_BY_TITLE = f"""
WITH {SEASON_STEPS}
SELECT calendar_id, league_id, race_name, title_key, race_date,
       row_number() OVER (PARTITION BY league_id ORDER BY calendar_id)::INT AS remaining_order
FROM (SELECT *, {_TITLE_KEY} AS title_key FROM open_races)
ANTI JOIN (SELECT league_id, {_TITLE_KEY} AS title_key FROM season_results
           WHERE race_name IS NOT NULL) USING (league_id, title_key)
"""

RECENT_FORM = f"""
WITH {SEASON_STEPS}
SELECT roster_id, league_id, driver_name, result_count, form, form_rank FROM plain_form
"""

RECENT_FORM_WITH_ALIASES = f"""
WITH {SEASON_STEPS}, {_build_form_ctes("resolved", "renamed_results")}
SELECT roster_id, r.league_id, r.driver_name, r.form, p.form AS plain_form, r.form_rank
FROM resolved_form r JOIN plain_form p USING (roster_id)
"""

TEAM_FORM = f"""
WITH {SEASON_STEPS}
SELECT roster_id, league_id, team_name, form, team_mean, team_std, team_rank FROM team_form
"""

MATCH_DRIVER_NAMES = f"""
WITH {SEASON_STEPS}
SELECT m.league_id, m.driver_name, canonical_name, matched_by, listed IS NOT NULL AS on_roster,
       count(*) AS result_rows
FROM matched_results m
LEFT JOIN roster_names n ON n.league_id = m.league_id AND n.driver_name = m.canonical_name
WHERE m.driver_name IS NOT NULL
GROUP BY ALL
"""

RESOLVE_ALIAS_CHAINS = f"""
WITH RECURSIVE {SEASON_STEPS},
moves AS (
    SELECT a.* FROM aliases a
    ANTI JOIN roster_names n ON n.league_id = a.league_id AND n.driver_name = a.alias_name
),
walks AS (
    SELECT league_id, alias_name, alias_name AS reached, [alias_name] AS seen FROM aliases
    UNION ALL
    SELECT w.league_id, w.alias_name, target, list_append(seen, target)
    FROM walks w JOIN moves m ON m.league_id = w.league_id AND m.alias_name = w.reached
    WHERE NOT list_contains(seen, target)
),
ends AS (
    SELECT w.league_id, w.alias_name, if(listed, 'roster', 'dead_end') AS ending,
           reached AS final_name, (len(seen) - 1)::INT AS hops
    FROM walks w
    LEFT JOIN roster_names n ON n.league_id = w.league_id AND n.driver_name = w.reached
    ANTI JOIN moves m ON m.league_id = w.league_id AND m.alias_name = w.reached
)
SELECT league_id, alias_name, coalesce(ending, 'loop') AS outcome, final_name, hops
FROM aliases LEFT JOIN ends USING (league_id, alias_name)
"""

SEASON_TEAM_STANDINGS = f"""
WITH {SEASON_STEPS}
SELECT league_id,
       row_number() OVER (PARTITION BY league_id
                          ORDER BY sum(points) DESC, team_name NULLS LAST)::INT AS standing,
       team_name, sum(points)::BIGINT AS points, count(*)::INT AS line_count
FROM standings GROUP BY league_id, team_name
"""

TITLE_CONTENDERS = f"""
WITH {SEASON_STEPS}
SELECT *, best_total >= leader_points AS in_contention FROM (
    SELECT roster_id, league_id, driver_name, points, coalesce(races, 0)::INT AS races_left,
           points + 26 * coalesce(races, 0) AS best_total,
           max(points) OVER (PARTITION BY league_id) AS leader_points
    FROM standings
    LEFT JOIN (SELECT league_id, count(*) AS races FROM remaining GROUP BY ALL) USING (league_id)
)
"""

CHAMPIONSHIP_LEADERS = f"""
WITH {SEASON_STEPS},
earned AS (
    SELECT league_id, roster_id, driver_name, {iso_date("race_date")} AS earned_on,
           coalesce(worth, 0) + coalesce(fastest_lap <> '', false)::INT AS points
    FROM renamed_results JOIN roster USING (league_id, driver_name)
    LEFT JOIN scale ON place = trunc({number("finish_position")})
),
leaders AS (
    SELECT league_id, race_date, driver_name AS leader_name, sum(points)::BIGINT AS leader_points
    FROM (SELECT DISTINCT league_id, earned_on AS race_date FROM earned)
    JOIN earned USING (league_id) WHERE earned_on <= race_date
    GROUP BY league_id, race_date, roster_id, driver_name
    QUALIFY row_number() OVER (PARTITION BY league_id, race_date
                               ORDER BY leader_points DESC, roster_id) = 1
)
SELECT *, coalesce(leader_name <> lag(leader_name) OVER (PARTITION BY league_id ORDER BY race_date),
                   false) AS lead_changed
FROM leaders
"""

AUDIT_SEASON = f"""
WITH {SEASON_STEPS},
faults(league_id, table_name, column_name, fault, example) AS (
    SELECT league_id, 'season_results', 'race_date', 'not_a_date', race_date
    FROM season_results WHERE race_date IS NOT NULL AND {iso_date("race_date")} IS NULL
    UNION ALL
    SELECT league_id, 'season_results', 'finish_position', 'not_a_number', finish_position
    FROM season_results WHERE finish_position IS NOT NULL AND {number("finish_position")} IS NULL
    UNION ALL
    SELECT m.league_id, 'season_results', 'driver_name', 'unmatched', m.driver_name
    FROM matched_results m
    ANTI JOIN roster n ON n.league_id = m.league_id AND n.driver_name = m.canonical_name
    UNION ALL
    SELECT league_id, 'season_results', 'driver_name', 'repeated', driver_name
    FROM (FROM season_results EXCEPT ALL SELECT DISTINCT * FROM season_results)
    UNION ALL
    SELECT league_id, 'roster', 'driver_name', 'missing', NULL FROM roster WHERE driver_name IS NULL
    UNION ALL
    SELECT league_id, 'roster', 'driver_name', 'repeated', driver_name
    FROM roster WHERE driver_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_id, driver_name) > 1
    UNION ALL
    SELECT league_id, 'race_calendar', 'race_name', 'undated', race_name
    FROM calendar WHERE race_date IS NULL
    UNION ALL
    SELECT league_id, 'grid_overrides', 'driver_id', 'unmatched', driver_id::VARCHAR
    FROM grid_overrides LEFT JOIN race_calendar USING (calendar_id)
    ANTI JOIN roster USING (league_id, driver_id)
)
SELECT league_id, table_name, column_name, fault, count(*) AS row_count, min(example) AS example
FROM faults GROUP BY ALL
"""
