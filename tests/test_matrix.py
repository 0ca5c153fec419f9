"""Tests for training matrix binning and materialization."""

import numpy as np
import pyarrow as pa
import pytest

from formcast.learning.blocks import pack
from formcast.learning.imbalance import ClassSizes, without_oversampling
from formcast.learning.matrix import TrainingMatrix


def test_materializes_only_binned_blocks(spark, stored_rows):
    columns = ["id AS result_id", "int(id % 2) AS winner", "array(id / 7) AS features"]
    train_df = spark.range(1000, numPartitions=2).selectExpr(*columns)
    binned = TrainingMatrix(
        without_oversampling(train_df), ClassSizes(500, 500)
    ).binned(32)
    assert stored_rows == [2]
    assert sum(len(block.winners) for block in binned.stored.collect()) == 1000


@pytest.mark.parametrize("count", [0, 1, 31, 64])
def test_binning_with_few_edges_matches_searchsorted_without_calling_it(
    count, monkeypatch
):
    bin_edges = np.arange(float(count))
    values = [*bin_edges, *(bin_edges + 0.5), -0.0, -np.inf, np.inf, np.nan]
    expected = np.searchsorted(bin_edges, values).tolist()
    batch = pa.RecordBatch.from_pylist(
        [{"lot": 0, "winner": 0, "features": [x]} for x in values]
    )
    monkeypatch.delattr(np, "searchsorted")
    (block,) = pack([bin_edges], [batch])
    assert block["bins"].to_pylist() == [[bytes(expected)]]
