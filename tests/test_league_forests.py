"""Tests that the small-league and large-league code paths train the same forest."""

import numpy as np
import pytest

from formcast.learning.league_forests import ForestParams, LeagueForests
from tests.support import column, make_df


def test_small_league_path_skips_materialization_and_matches_large_path(
    spark, stored_rows, monkeypatch
):
    samples = np.random.default_rng(0).integers(0, [2, 9, 3, 6], (300, 4)).tolist()
    labelled_rows = [
        (
            i or None,
            league,
            float(grid),
            ["a", "b", None][country],
            int(grid + country < noise),
        )
        for i, (league, grid, country, noise) in enumerate(samples)
    ]
    schema = "result_id long, league_id long, grid double, country string, winner int"
    df = make_df(spark, schema, labelled_rows)

    def fit_and_score():
        forests = LeagueForests.fit(
            df, ["grid", "country"], ForestParams(trees=3, depth=2)
        )
        return column(forests.score(df), "probability", "result_id")

    small_league_scores = fit_and_score()
    assert max(stored_rows) < len(labelled_rows)
    monkeypatch.setattr("formcast.learning.league_forests._SHARD_ROWS", 149)
    monkeypatch.setattr("formcast.learning.preprocessing._MOST_INLINE_CODES", 1)
    assert fit_and_score() == pytest.approx(small_league_scores)
