"""Tests comparing the NumPy hash implementation with Spark's xxhash64."""

import string

import numpy as np
from pyspark.sql.functions import lit, xxhash64

from formcast.functions.hashes import INITIAL_HASH, extend_hash
from tests.support import make_df


def test_hash_matches_spark_for_integers_and_variable_length_strings(spark):
    longs = np.array([0, -1, 2**63 - 1])
    ints = np.array([-(2**31), 7, 0], np.int32)
    texts = ["", *(("é" + string.printable)[:length] for length in range(1, 75))]
    df = make_df(spark, "big bigint, small int", zip(longs.tolist(), ints.tolist()))
    expected = df.select(
        *(xxhash64("big", "small", lit(text)) for text in texts)
    ).collect()
    actual = np.column_stack(
        [extend_hash(INITIAL_HASH, longs, ints, text) for text in texts]
    )
    assert actual.view(np.int64).tolist() == list(map(list, expected))
