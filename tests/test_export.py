"""Tests for the cost of counting training rows per exported tree node."""

from formcast.learning.export import ModelTables
from tests.support import column


def test_counts_node_rows_without_exploding_per_tree(sets, forest, capsys):
    nodes_df = ModelTables.of([forest], sets.split("train").repartition(3)).nodes
    nodes_df.explain()
    assert "Generate" not in capsys.readouterr().out
    assert (
        column(nodes_df.filter("node_id = 1"), "train_rows")
        == [sets.sizes["train"].rows] * 30
    )
