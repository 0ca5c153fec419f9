"""Tests for which archive rows are used to build entry list features."""

from formcast.history import entries
from tests.support import make_df, table, collect_sorted_tuples


def test_ranks_history_only_for_entered_drivers(spark, monkeypatch):
    id_columns = ("result_id", "race_id", "driver_id", "constructor_id")
    results = [
        dict(zip(id_columns, (n, n, n % 20, n % 2)), points=str(n)) for n in range(100)
    ]
    archive = {
        name: table(spark, name, []) for name in ("races", "drivers", "circuits")
    }
    archive["constructors"] = table(spark, "constructors", [])
    archive["race_results"] = table(spark, "race_results", results)
    ranked_driver_ids = set()
    original_leaderboard = entries.leaderboard

    def spy_leaderboard(df, *args):
        ranked_driver_ids.update(row.driver_id for row in df.collect())
        return original_leaderboard(df, *args)

    monkeypatch.setattr(entries, "leaderboard", spy_leaderboard)
    schema = "race_id long, circuit_id long, driver_id long, constructor_id long, grid string"
    entries_df = make_df(
        spark, schema, [(500, 1, 3, 0, "1"), (501, 1, None, None, "2")]
    )
    features_df = entries.entry_features(entries_df, archive)
    actual = collect_sorted_tuples(
        features_df, "race_id", "points_moving_avg", "constructor_points_mean"
    )
    assert actual == [(500, 63.0, 49.0), (501, None, 0.0)]
    assert ranked_driver_ids == {3}
