"""Tests for how and when training data fingerprints are computed."""

from threading import Event

from pyspark.sql.functions import isnull, xxhash64

from formcast.learning import training
from formcast.learning.fingerprints import fingerprints


def test_digest_is_exact_sum_of_signed_row_hashes(spark):
    columns = [
        "id AS result_id",
        "int(id % 2) AS winner",
        "id / 7 AS grid",
        "id % 3 AS part",
    ]
    df = spark.range(3000).selectExpr(*columns)
    hashes_df = df.select(
        "part", xxhash64("result_id", "winner", isnull("grid"), "grid")
    )
    expected = dict.fromkeys(range(3), 0)
    for part, row_hash in hashes_df.collect():
        expected[part] += row_hash
    actual = fingerprints(df, ["grid"], "part")
    assert {
        part: fingerprint.digest for part, fingerprint in actual.items()
    } == expected


def test_matrix_build_does_not_block_on_fingerprinting(sets, monkeypatch):
    matrix_started = Event()
    original_matrix = sets.matrix
    original_recipe = training.recipe

    def signal_then_build_matrix(oversample):
        matrix_started.set()
        return original_matrix(oversample)

    def wait_then_build_recipe(*args, **kwargs):
        assert matrix_started.wait(10)
        return original_recipe(*args, **kwargs)

    monkeypatch.setattr(sets, "matrix", signal_then_build_matrix)
    monkeypatch.setattr(training, "recipe", wait_then_build_recipe)
    bundle = training.train(sets, tune=False, numTrees=1)
    assert bundle.recipe == original_recipe(
        sets, "random_forest", False, False, numTrees=1
    )
