"""Fitted tree ensembles as a node table, with conversion to MLlib models for JVM scoring."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession

from formcast.learning.histograms import LEAF, MAX_DEPTH, Level
from formcast.sources import folders
from formcast.sources.scratch import scratch_path, scratch_scope

Model = RandomForestClassificationModel | GBTClassificationModel

# The Spark version whose model format ``as_model`` writes. Later versions can still read it.
_MODEL_FORMAT = "4.1.0"


@dataclass(frozen=True)
class Trees:
    """A tree ensemble stored as ``nodes``, keyed by one-based ``tree_number`` and ``node_id``.

    ``features`` is the feature count. At node *n*, rows whose ``feature`` is at most
    ``split_value`` go to node 2n and the rest to 2n + 1. A forest's probability is the mean
    ``leaf_value``. For boosted trees, the log odds are ``base_score`` plus the sum of leaf values.
    """

    nodes: pa.Table
    features: int
    base_score: float | None = None

    @classmethod
    def of(
        cls,
        tree_batches: Sequence[Sequence[Level]],
        bin_edges: Sequence[np.ndarray],
        base_score: float | None = None,
    ) -> Trees:
        """Build an ensemble from batches of trees trained on features binned by ``bin_edges``."""
        nodes = pa.concat_tables(_reachable_nodes(tree_batches, bin_edges))
        sort_keys = [("tree_number", "ascending"), ("node_id", "ascending")]
        return cls(nodes.sort_by(sort_keys), len(bin_edges), base_score)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Trees:
        """Load an ensemble written by ``save``."""
        nodes = pq.read_table(pa.BufferReader(folders.read_bytes(spark, path)))
        return cls(
            nodes.replace_schema_metadata(),
            *json.loads(nodes.schema.metadata[b"trees"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ensemble to a single new Parquet file."""
        metadata = {"trees": json.dumps([self.features, self.base_score])}
        _write_table(spark, path, self.nodes.replace_schema_metadata(metadata))

    def importances(self) -> list[float]:
        """Return each feature's share of total gain. Trees in a forest are weighted equally."""
        split_nodes = self.nodes.filter(self.nodes["feature"].is_valid())
        trees, features, gains = (
            split_nodes[x].to_numpy() for x in ("tree_number", "feature", "gain")
        )
        if self.base_score is None:
            gains = gains / np.bincount(trees, gains)[trees]
        return (
            np.bincount(features, gains, self.features) / (gains.sum() or 1)
        ).tolist()

    def as_model(self, spark: SparkSession) -> Model:
        """Convert to an MLlib model by writing the trees in MLlib's format and loading them."""
        is_forest = self.base_score is None
        model_cls = (
            RandomForestClassificationModel if is_forest else GBTClassificationModel
        )
        nodes = self.nodes if is_forest else self._with_base_tree()
        num_trees = len(nodes["tree_number"].unique())
        sizes = {"numFeatures": self.features, "numClasses": 2, "numTrees": num_trees}
        if is_forest:
            settings = {"impurity": "gini", "numTrees": num_trees}
            tree_metadata = _build_metadata_json(
                "classification.DecisionTreeClassificationModel"
            )
        else:
            settings = {"impurity": "variance"}
            tree_metadata = _build_metadata_json(
                "regression.DecisionTreeRegressionModel"
            )
        # MLlib's GBT margin is half the log odds, so each tree has weight 0.5.
        tree_cols = [
            np.arange(num_trees, dtype=np.int32),
            [tree_metadata] * num_trees,
            np.full(num_trees, 0.5),
        ]
        trees_table = pa.table(tree_cols, ["treeID", "metadata", "weights"])
        with scratch_scope(spark):
            path = scratch_path(spark, "trees")
            model_metadata = _build_metadata_json(
                f"classification.{model_cls.__name__}", settings, **sizes
            )
            folders.write_text(spark, f"{path}/metadata/part-00000", model_metadata)
            _write_table(spark, f"{path}/treesMetadata/trees.parquet", trees_table)
            _write_table(
                spark, f"{path}/data/nodes.parquet", _to_mllib_nodes(nodes, is_forest)
            )
            return model_cls.load(path)

    def _with_base_tree(self) -> pa.Table:
        leaf = {
            "tree_number": 0,
            "node_id": 1,
            "leaf_value": self.base_score,
            "gain": 0.0,
        }
        return pa.concat_tables(
            [pa.Table.from_pylist([leaf], self.nodes.schema), self.nodes]
        )


def _reachable_nodes(
    tree_batches: Sequence[Sequence[Level]], bin_edges: Sequence[np.ndarray]
) -> Iterator[pa.Table]:
    max_bins = max(map(len, bin_edges)) + 1
    padded_edges = np.stack(
        [np.pad(edges, (0, max_bins - len(edges))) for edges in bin_edges]
    )
    first_tree = 1
    for levels in tree_batches:
        node_idx = np.arange(len(levels[0].feature))
        for depth, level in enumerate(levels):
            feature = level.feature[node_idx]
            is_leaf = level.feature[node_idx] == LEAF
            tree_idx, node_offset = np.divmod(node_idx, 2**depth)
            yield pa.table(
                {
                    "tree_number": pa.array(first_tree + tree_idx, pa.int32()),
                    "node_id": pa.array(2**depth + node_offset, pa.int32()),
                    "feature": pa.array(feature, pa.int32(), is_leaf),
                    "split_value": pa.array(
                        padded_edges[feature, level.cut[node_idx]], mask=is_leaf
                    ),
                    "leaf_value": pa.array(level.value[node_idx], mask=~is_leaf),
                    "gain": level.gain[node_idx].astype(float),
                }
            )
            node_idx = (2 * node_idx[~is_leaf, None] + [0, 1]).ravel()
        first_tree += len(levels[0].feature)


def _to_mllib_nodes(nodes: pa.Table, is_forest: bool) -> pa.Table:
    """Convert sorted nodes to MLlib's schema: contiguous IDs, with children after their parent."""

    def fill_nulls(name: str, fill_value: float = 0) -> np.ndarray:
        return nodes[name].fill_null(fill_value).to_numpy()

    def build_struct(**fields) -> pa.StructArray:
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    trees = fill_nulls("tree_number")
    node_id = fill_nulls("node_id")
    feature = fill_nulls("feature", LEAF)
    tree_keys = trees.astype(np.int64) << MAX_DEPTH + 2
    value = fill_nulls("leaf_value")

    def to_mllib_ids(node_ids: np.ndarray) -> np.ndarray:
        root_idx, node_idx = np.searchsorted(
            tree_keys + node_id, [tree_keys, tree_keys + node_ids]
        )
        return (node_idx - root_idx).astype(np.int32)

    impurity_stats = (
        [1 - value, value] if is_forest else [np.ones_like(value), value, value**2]
    )
    node_data = build_struct(
        id=to_mllib_ids(node_id),
        prediction=value.round() if is_forest else value,
        impurity=np.zeros(len(node_id)),
        impurityStats=np.column_stack(impurity_stats).tolist(),
        rawCount=np.ones(len(node_id), np.int64),
        gain=fill_nulls("gain"),
        leftChild=np.where(feature == LEAF, LEAF, to_mllib_ids(2 * node_id)),
        rightChild=np.where(feature == LEAF, LEAF, to_mllib_ids(2 * node_id + 1)),
        split=build_struct(
            featureIndex=feature,
            leftCategoriesOrThreshold=fill_nulls("split_value")[:, None].tolist(),
            numCategories=np.full(len(node_id), -1, np.int32),
        ),
    )
    return pa.table({"treeID": trees - trees[0], "nodeData": node_data})


def _build_metadata_json(
    class_name: str, settings: dict | None = None, **sizes: int
) -> str:
    return json.dumps(
        {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": _MODEL_FORMAT,
            "uid": f"trees_{uuid.uuid4().hex[:12]}",
            "paramMap": settings or {},
            "defaultParamMap": {},
            **sizes,
        }
    )


def _write_table(spark: SparkSession, path: str, table: pa.Table) -> None:
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink)
    folders.write_bytes(spark, path, sink.getvalue().to_pybytes())
