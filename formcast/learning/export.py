"""Export saved models as plain tables, for auditing their splits and scoring in any SQL engine."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    get,
    lit,
    sequence,
)

from formcast.learning.blocks import group_by_row_count
from formcast.learning.bundle import ModelBundle
from formcast.learning.models import RANDOM_FOREST
from formcast.learning.preprocessing import Preprocessing
from formcast.session import add_package_to_worker_path

_NODE_KEYS = ["tree_number", "node_id"]
_CHUNK_ROWS = 1 << 15


@dataclass(frozen=True)
class ModelTables:
    """The tree ``nodes`` and ``preprocessing`` tables of several models, keyed by ``model_type``.

    At node *n*, a row goes to 2n if its preprocessed ``feature_name`` is at most ``split_value``,
    otherwise to 2n + 1. A forest's probability is the mean ``leaf_value``. A boosted model's is the
    logistic function of the summed leaf values plus ``base_score``.
    """

    nodes: DataFrame
    preprocessing: DataFrame

    @classmethod
    def of(cls, bundles: Iterable[ModelBundle], train_df: DataFrame) -> ModelTables:
        """Export the models. ``train_rows`` counts the raw training rows that reach each node."""
        bundles = list(bundles)
        preprocessing_dfs = (
            bundle.preprocessing.as_table().select(
                lit(bundle.model_type).alias("model_type"), "*"
            )
            for bundle in bundles
        )
        node_dfs = (
            _with_train_row_counts(_build_node_table(bundle), bundle, train_df)
            for bundle in bundles
        )
        return cls(
            reduce(DataFrame.union, node_dfs),
            reduce(DataFrame.union, preprocessing_dfs),
        )

    def score(
        self, model_type: str, df: DataFrame, key: str = "result_id"
    ) -> DataFrame:
        """Score raw rows using only the tables; return the unique ``key`` and ``probability``."""
        model_filter = col("model_type") == model_type
        preprocessing = Preprocessing.from_table(
            self.preprocessing.filter(model_filter)
        )
        leaves_df = _walk(self.nodes.filter(model_filter), preprocessing, df)
        margin = F.sum("leaf_value") + F.max("base_score")
        prob = (
            avg("leaf_value") if model_type == RANDOM_FOREST else 1 / (1 + exp(-margin))
        )
        return leaves_df.groupBy(key).agg(prob.alias("probability"))


def _build_node_table(bundle: ModelBundle) -> DataFrame:
    if bundle.trees is None:
        raise ValueError(
            f"The {bundle.model_type} model was saved without its nodes; retrain it."
        )
    feature_names = pa.array(bundle.features).take(bundle.trees.nodes["feature"])
    nodes = bundle.trees.nodes.append_column("feature_name", feature_names)
    return bundle.preprocessing.codes.sparkSession.createDataFrame(nodes).select(
        lit(bundle.model_type).alias("model_type"),
        *_NODE_KEYS,
        "feature_name",
        "split_value",
        "leaf_value",
        lit(bundle.trees.base_score or 0.0).alias("base_score"),
    )


def _with_train_row_counts(
    nodes: DataFrame, bundle: ModelBundle, train_df: DataFrame
) -> DataFrame:
    """Add ``train_rows``. Each task counts all nodes at once, so rows are not exploded per tree."""
    add_package_to_worker_path(train_df.sparkSession)
    vectors_df = bundle.preprocessing.with_vector(
        train_df.select(*bundle.features)
    ).select("features")
    count_partition = partial(_count_by_node, bundle.trees.nodes)
    counts_df = (
        vectors_df.mapInArrow(
            count_partition, "tree_number int, node_id int, count bigint"
        )
        .groupBy(*_NODE_KEYS)
        .agg(F.sum("count").alias("train_rows"))
    )
    joined_df = nodes.join(counts_df, _NODE_KEYS, "left").fillna(0, ["train_rows"])
    return joined_df.select(*nodes.columns, "train_rows")


def _count_by_node(
    nodes: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the feature vectors that reach each of the sorted ``nodes``."""
    splits = list(
        zip(
            *(
                nodes[name].to_pylist()
                for name in (*_NODE_KEYS, "feature", "split_value")
            )
        )
    )
    index_by_node = {
        (tree, node): index for index, (tree, node, *_) in enumerate(splits)
    }
    counts = np.zeros(len(splits), np.int64)
    for chunk in map(pa.concat_batches, group_by_row_count(batches, _CHUNK_ROWS)):
        values = chunk["features"].flatten().to_numpy().reshape(len(chunk), -1).T.copy()
        root_mask = np.ones(len(chunk), bool)
        stack = [
            (index, root_mask)
            for (_, node), index in index_by_node.items()
            if node == 1
        ]
        while stack:
            index, node_mask = stack.pop()
            tree, node, feature, split_value = splits[index]
            counts[index] += np.count_nonzero(node_mask)
            if feature is not None:
                goes_left = node_mask & (values[feature] <= split_value)
                stack.append((index_by_node[tree, 2 * node], goes_left))
                stack.append((index_by_node[tree, 2 * node + 1], node_mask ^ goes_left))
    yield from nodes.select(_NODE_KEYS).append_column(
        "count", pa.array(counts)
    ).to_batches()


def _walk(nodes: DataFrame, preprocessing: Preprocessing, df: DataFrame) -> DataFrame:
    """Route each row to its leaf in every tree. One model's nodes are few enough to broadcast."""
    num_trees, max_node_id = nodes.agg(*map(F.max, _NODE_KEYS)).first()
    feature_index = (
        array_position(lit(preprocessing.features), col("feature_name")) - 1
    ).cast("int")
    splits_df = nodes.dropna(subset="feature_name").select(
        *_NODE_KEYS, feature_index.alias("place"), "split_value"
    )
    goes_right = get("features", "place") > col("split_value")
    child_id = coalesce(2 * col("node_id") + goes_right.cast("int"), "node_id")
    routed_df = preprocessing.with_vector(df).select(
        "*", explode(sequence(lit(1), lit(num_trees))).alias("tree_number")
    )
    routed_df = routed_df.withColumn("node_id", lit(1))
    for _ in range(max_node_id.bit_length() - 1):
        joined_df = routed_df.join(broadcast(splits_df), _NODE_KEYS, "left")
        routed_df = joined_df.withColumn("node_id", child_id).drop(
            "place", "split_value"
        )
    return routed_df.join(
        broadcast(nodes.select(*_NODE_KEYS, "leaf_value", "base_score")),
        _NODE_KEYS,
        "left",
    )
