"""DuckDB SQL reference implementations of the archive queries, used for comparison in tests."""

from formcast.features import ALL_FEATURES
from formcast.functions.sql import number

# Shared CTEs for a WITH clause. A query evaluates only the ones it references.
ARCHIVE_STEPS = f"""
results AS (
    SELECT result_id, race_id, driver_id, constructor_id, recorded_at,
           {number("r.grid")} AS grid,
           {number("r.finish_position")} AS finish_position,
           {number("r.points")} AS points,
           coalesce({number("r.finish_position")} = 1, false)::INT AS winner
    FROM race_results r
),
enriched AS (
    SELECT r.*, e.league_id, e.race_year, e.race_round, e.race_date, e.circuit_id, d.nationality,
           t.nationality AS nationality_constructor, c.circuit_name, c.locality, c.country
    FROM results r
    LEFT JOIN races e ON e.race_id = r.race_id
    LEFT JOIN drivers d ON d.driver_id = r.driver_id
    LEFT JOIN constructors t ON t.constructor_id = r.constructor_id
    LEFT JOIN circuits c ON c.circuit_id = e.circuit_id
),
rolling_form AS (
    SELECT result_id, race_id, driver_id,
           avg(points) OVER three AS points_moving_avg,
           avg(winner) OVER five AS win_rate_5,
           avg(coalesce(finish_position <= 3, false)::INT) OVER five AS podium_rate_5,
           avg(finish_position) OVER five AS avg_position_5
    FROM results
    WINDOW three AS (PARTITION BY driver_id ORDER BY race_id, result_id
                     ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
           five AS (PARTITION BY driver_id ORDER BY race_id, result_id
                    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
qualifying_form AS (
    SELECT qualify_id, race_id, driver_id,
           avg({number("qual_position")}) OVER (
               PARTITION BY driver_id ORDER BY race_id, qualify_id
               ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS qual_position_avg
    FROM qualifying
),
prior_standings AS (
    SELECT standing_id, race_id, driver_id,
           lag({number("points")}) OVER career AS points_championship,
           lag({number("standing_position")}) OVER career AS position_championship
    FROM driver_standings
    WINDOW career AS (PARTITION BY driver_id ORDER BY race_id, standing_id)
),
wins_by_circuit AS (
    SELECT result_id, driver_id, circuit_id,
           CASE WHEN circuit_id IS NOT NULL THEN sum(winner) OVER (
               PARTITION BY driver_id, circuit_id ORDER BY race_id, result_id) - winner
           END::BIGINT AS circuit_wins
    FROM enriched
),
team_history AS (
    SELECT result_id, constructor_id,
           coalesce(avg(points) OVER past, 0) AS constructor_points_mean,
           coalesce(stddev_samp(points) OVER past, 0) AS constructor_points_std,
           coalesce(avg(finish_position) OVER past, (SELECT max(finish_position) FROM results))
               AS constructor_position_mean,
           coalesce(sum(winner) OVER past, 0)::BIGINT AS constructor_wins
    FROM results
    WINDOW past AS (PARTITION BY constructor_id ORDER BY race_id, driver_id, result_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
features AS (
    SELECT result_id, race_id, driver_id, race_year, winner, {", ".join(ALL_FEATURES)}
    FROM (SELECT *, grid - finish_position AS grid_to_position_gap FROM enriched)
    JOIN rolling_form USING (result_id, race_id, driver_id)
    JOIN (SELECT result_id, circuit_wins::DOUBLE AS circuit_wins FROM wins_by_circuit)
        USING (result_id)
    JOIN (SELECT * REPLACE (constructor_wins::DOUBLE AS constructor_wins) FROM team_history)
        USING (result_id)
    LEFT JOIN (SELECT DISTINCT ON (race_id, driver_id) * FROM qualifying_form ORDER BY qualify_id)
        USING (race_id, driver_id)
    LEFT JOIN (SELECT DISTINCT ON (race_id, driver_id) * FROM prior_standings ORDER BY standing_id)
        USING (race_id, driver_id)
)"""

ENRICH_RESULTS = f"""
WITH {ARCHIVE_STEPS}
SELECT result_id, race_id, driver_id, constructor_id, grid, finish_position, points, race_year,
       race_round, circuit_id, nationality, nationality_constructor, circuit_name, locality, country
FROM enriched
"""

TRAINING_FEATURES = f"WITH {ARCHIVE_STEPS} SELECT * FROM features"
DRIVER_ROLLING_FORM = f"WITH {ARCHIVE_STEPS} SELECT * FROM rolling_form"
QUALIFYING_FORM = f"WITH {ARCHIVE_STEPS} SELECT * FROM qualifying_form"
PRIOR_STANDINGS = f"WITH {ARCHIVE_STEPS} SELECT * FROM prior_standings"
DRIVER_CIRCUIT_WINS = f"WITH {ARCHIVE_STEPS} SELECT * FROM wins_by_circuit"
CONSTRUCTOR_HISTORY = f"WITH {ARCHIVE_STEPS} SELECT * FROM team_history"

ATTACH_SIDE_FEATURES = f"""
WITH {ARCHIVE_STEPS}
SELECT result_id, qualify_id, standing_id, qual_position_avg, points_championship,
       position_championship
FROM results
LEFT JOIN qualifying_form USING (race_id, driver_id)
LEFT JOIN prior_standings USING (race_id, driver_id)
"""

LEAK_FREE_FEATURES = f"""
WITH {ARCHIVE_STEPS},
dated AS (SELECT * FROM enriched WHERE race_date IS NOT NULL),
past_results AS (
    SELECT r.result_id, p.points, p.winner, p.finish_position,
           row_number() OVER (PARTITION BY r.result_id
                              ORDER BY p.race_date DESC, p.race_id DESC, p.result_id DESC) AS age
    FROM dated r JOIN dated p ON p.driver_id = r.driver_id AND p.race_date < r.race_date
),
past_qualifying AS (
    SELECT r.result_id, {number("p.qual_position")} AS qual_position,
           row_number() OVER (PARTITION BY r.result_id
                              ORDER BY p.race_date DESC, p.race_id DESC, p.qualify_id DESC) AS age
    FROM dated r JOIN (FROM qualifying JOIN races USING (race_id)) p
        ON p.driver_id = r.driver_id AND p.race_date < r.race_date
),
past_standings AS (
    SELECT r.result_id, {number("p.points")} AS points_championship
    FROM dated r JOIN (FROM driver_standings JOIN races USING (race_id)) p
        ON p.driver_id = r.driver_id AND p.race_date < r.race_date
        AND year(p.race_date) = year(r.race_date)
    QUALIFY row_number() OVER (PARTITION BY r.result_id
                               ORDER BY p.race_date DESC, p.race_id DESC, p.standing_id DESC) = 1
),
past_teams AS (
    SELECT result_id, race_date,
           avg(points) OVER past AS constructor_points_mean,
           stddev_samp(points) OVER past AS constructor_points_std,
           avg(finish_position) OVER past AS constructor_position_mean,
           coalesce(sum(winner) OVER past, 0)::BIGINT AS constructor_wins
    FROM dated
    WINDOW past AS (PARTITION BY constructor_id ORDER BY race_date
                    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT result_id, race_date, points_moving_avg, win_rate_5, avg_position_5, qual_position_avg,
       points_championship, constructor_points_mean, constructor_points_std,
       constructor_position_mean, constructor_wins
FROM past_teams
LEFT JOIN (SELECT result_id, avg(points) FILTER (age <= 3) AS points_moving_avg,
                  avg(winner) AS win_rate_5, avg(finish_position) AS avg_position_5
           FROM past_results WHERE age <= 5 GROUP BY result_id) USING (result_id)
LEFT JOIN (SELECT result_id, avg(qual_position) AS qual_position_avg
           FROM past_qualifying WHERE age <= 3 GROUP BY result_id) USING (result_id)
LEFT JOIN past_standings USING (result_id)
"""

RACE_PODIUMS = f"""
WITH {ARCHIVE_STEPS},
finishers AS (
    SELECT DISTINCT ON (race_id, driver_id) * FROM results WHERE finish_position IS NOT NULL
    ORDER BY finish_position, result_id
),
at_flag AS (
    SELECT race_id, list(driver_id ORDER BY finish_position, result_id) AS field
    FROM finishers GROUP BY race_id HAVING count(*) >= 3
)
SELECT race_id, race_name, race_year,
       field[1] AS winner_id, field[2] AS second_id, field[3] AS third_id
FROM at_flag LEFT JOIN races USING (race_id)
"""

FORM_LEADERS = f"""
WITH {ARCHIVE_STEPS},
entrants AS (
    SELECT league_id, min(result_id) AS result_id FROM enriched
    WHERE race_id IN (SELECT max(race_id) FROM enriched WHERE league_id IS NOT NULL
                      GROUP BY league_id)
    GROUP BY league_id, driver_id
)
SELECT league_id,
       row_number() OVER (PARTITION BY league_id ORDER BY points_moving_avg DESC, driver_id)::INT
           AS form_place,
       race_id, driver_id, surname, points_moving_avg, win_rate_5
FROM entrants JOIN rolling_form USING (result_id) LEFT JOIN drivers USING (driver_id)
WHERE points_moving_avg IS NOT NULL
QUALIFY form_place <= 3
"""

AUDIT_HISTORY = rf"""
WITH entries AS (
    SELECT 'race_results' AS table_name, result_id AS row_id, race_id, driver_id, constructor_id,
           grid, finish_position, points
    FROM race_results
    UNION ALL BY NAME
    SELECT 'qualifying' AS table_name, qualify_id AS row_id, race_id, driver_id, qual_position
    FROM qualifying
    UNION ALL BY NAME
    SELECT 'driver_standings' AS table_name, standing_id AS row_id, race_id, driver_id, points,
           standing_position
    FROM driver_standings
)
SELECT table_name, row_id, column_name, 'not_a_number' AS fault
FROM entries UNPIVOT (field FOR column_name IN
                      (grid, finish_position, points, qual_position, standing_position))
WHERE field NOT IN ('', '\N') AND {number("field")} IS NULL
UNION ALL SELECT table_name, row_id, 'race_id', 'unmatched'
          FROM entries ANTI JOIN races USING (race_id)
UNION ALL SELECT table_name, row_id, 'driver_id', 'unmatched'
          FROM entries ANTI JOIN drivers USING (driver_id)
UNION ALL SELECT table_name, row_id, 'constructor_id', 'unmatched'
          FROM entries ANTI JOIN constructors USING (constructor_id)
          WHERE constructor_id IS NOT NULL
UNION ALL SELECT 'races', race_id, 'circuit_id', 'unmatched'
          FROM races ANTI JOIN circuits USING (circuit_id) WHERE circuit_id IS NOT NULL
UNION ALL (SELECT table_name, row_id, 'driver_id', 'repeated' FROM entries
           QUALIFY row_id > min(row_id) OVER (PARTITION BY table_name, race_id, driver_id))
UNION ALL SELECT 'races', race_id, 'race_year', 'missing' FROM races WHERE race_year IS NULL
UNION ALL SELECT 'races', race_id, 'circuit_id', 'missing' FROM races WHERE circuit_id IS NULL
"""
