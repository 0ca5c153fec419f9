from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from formcast.llm import cube, mixing, queries
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    load_sample_documents,
    split_words,
)
from tests.support import data_dir, make_df, settings, override_slice_size

SOURCE_DOCUMENT_SCHEMA = "doc_id long, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"


def assert_balanced(plan):
    """Assert that each source's sample is close to its target word and document counts.

    The word count must be within half the largest document, and the document count within two.
    The document count may deviate further only if no sample that preserves it gets as close to
    the word target or falls within the word tolerance.
    """
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        target, rate = rows[0].target, rows[0].target / max(rows[0].source_size, 1)
        assert rows[0].source_size == sum(row.size for row in rows)
        assert all(abs(row.copies - rate) < 1 for row in rows)
        sampled_words = sum(row.copies * row.size for row in rows)
        assert abs(sampled_words - target) <= max(row.size for row in rows) / 2 + 1e-3
        if abs(sum(row.copies for row in rows) - rate * len(rows)) > 2:
            assert len(rows) <= 16
            candidates = np.array(
                list(product([int(rate), int(rate) + 1], repeat=len(rows)))
            )
            count_balanced = candidates[
                abs(candidates.sum(axis=1) - rate * len(rows)) < 2
            ]
            min_error = abs(count_balanced @ [row.size for row in rows] - target).min()
            assert min_error > max(
                abs(sampled_words - target), mixing.TOLERANCE * target
            )


@pytest.mark.parametrize(
    "sizes", [np.arange(500) ** 2, np.full(100, 7), np.array([0, 0, 5, 5, 900])]
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units(sizes):
    rng = np.random.default_rng(0)
    probabilities = rng.random(len(sizes))
    result = cube.run_flight_phase(probabilities, sizes, rng)
    assert (
        cube.is_fractional(result).sum() <= 2 and 0 <= result.min() <= result.max() <= 1
    )
    assert (result.sum(), result @ sizes) == pytest.approx(
        (probabilities.sum(), probabilities @ sizes)
    )


@pytest.mark.parametrize("steps_against_all", [0, 12])
def test_flight_phase_preserves_inclusion_probabilities(monkeypatch, steps_against_all):
    monkeypatch.setattr(cube, "_STEPS_AGAINST_ALL", steps_against_all)
    rng = np.random.default_rng(1)
    sizes = np.arange(12) ** 2
    probabilities = np.linspace(0.1, 0.9, 12)
    trials = [cube.run_flight_phase(probabilities, sizes, rng) for _ in range(1500)]
    np.testing.assert_allclose(np.mean(trials, axis=0), probabilities, atol=0.05)


def test_outlier_unit_is_rounded_early_enough_to_keep_sample_balanced():
    sizes = np.append(20_000, np.arange(500) ** 2 // 200)
    probabilities = np.full(501, 0.5)
    for seed in range(10):
        sample = cube.run_landing_phase(
            cube.run_flight_phase(probabilities, sizes, np.random.default_rng(seed)),
            sizes,
        )
        assert sample @ sizes == pytest.approx(probabilities @ sizes, rel=0.005)


@pytest.mark.parametrize("units", [1, 4, 9, 15, 18])
@pytest.mark.parametrize("dominant", [0, 5000])
def test_small_source_sample_is_within_slack_of_optimal_subset(units, dominant):
    for seed in range(20):
        rng = np.random.default_rng(seed)
        sizes = np.append(dominant, rng.lognormal(5, 1, units).astype(int))
        probabilities = np.full(len(sizes), rng.uniform(0.05, 0.95))
        subset_sums, target = {0}, probabilities @ sizes
        for size in sizes:
            subset_sums |= {total + size for total in subset_sums}
        sample = cube.draw(probabilities, sizes, rng, slack=0.01 * target)
        min_error = min(abs(total - target) for total in subset_sums)
        assert (
            set(sample) <= {0, 1}
            and abs(sample @ sizes - target) <= min_error + 0.01 * target
        )


def test_small_units_compensate_for_outlier_left_fractional_by_flight_phase():
    sizes = np.append(100_000, 90 + np.arange(600) % 20)
    probabilities = np.full(601, 0.3)
    for seed in range(5):
        sample = cube.draw(probabilities, sizes, np.random.default_rng(seed), slack=100)
        assert sample @ sizes == pytest.approx(probabilities @ sizes, abs=100)


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 95, "c": 395, None: 480, "unweighted": 20, "wordless": 0}
    rows = [(1, "w " * size, source) for source, size in sizes.items()]
    weights = [
        ("a", 3.0),
        ("b", 2.0),
        ("c", 3.0),
        (None, 1.0),
        ("wordless", 5.0),
        ("absent", 9.0),
    ]
    sizes_df = mixing.measure_document_sizes(
        documents(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    )
    targets_df = mixing.compute_source_targets(
        sizes_df, make_df(spark, WEIGHT_SCHEMA, weights)
    )
    assert dict(targets_df.select("source", "target").collect()) == pytest.approx(
        {"a": 30, "b": 285, "c": 513.75, None: 171.25, "unweighted": 0, "wordless": 0}
    )
    capped_targets_df = mixing.compute_source_targets(
        sizes_df, make_df(spark, WEIGHT_SCHEMA, weights), share=10
    )
    assert sum(row.target for row in capped_targets_df.collect()) == pytest.approx(
        3 * 980
    )


def test_large_source_plan_is_balanced_and_independent_of_partitioning(spark):
    rows = [
        (n, "w " * (n * 37 % 200), "hot" if n % 3 else f"s{n % 4}") for n in range(600)
    ]
    rows += [(7, "the same row", "hot")] * 200
    weights_df = make_df(
        spark, WEIGHT_SCHEMA, [("hot", 1.0), *((f"s{n}", 0.3 * n) for n in range(4))]
    )

    def collect_plan(docs):
        sizes_df = mixing.measure_document_sizes(docs)
        targets_df = mixing.compute_source_targets(sizes_df, weights_df)
        return mixing.plan_mix(sizes_df, targets_df, block_documents=16).collect()

    first = collect_plan(documents(spark, rows, SOURCE_DOCUMENT_SCHEMA))
    with settings(spark, {"spark.sql.shuffle.partitions": 3}), override_slice_size(
        spark, 100
    ):
        second = collect_plan(
            make_df(spark, SOURCE_DOCUMENT_SCHEMA, rows[::-1]).repartition(5)
        )
    assert_balanced(first)
    assert Counter(row[:6] for row in first) == Counter(row[:6] for row in second)


def test_mix_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (*row, ["a", "b", None][len(row[1] or "") % 3])
        for row in make_edge_case_documents()
    ]
    docs = documents(spark, rows, SOURCE_DOCUMENT_SCHEMA)
    plan_df = queries.build_cyclic_mix_plan(docs)
    plan_rows = plan_df.collect()
    mixed_df = mixing.apply_mix(docs, plan_df)
    assert_balanced(plan_rows)
    assert len(plan_rows) == len(rows) and mixed_df.columns == docs.columns
    assert Counter(
        (row.doc_id, len(split_words(row.text))) for row in mixed_df.collect()
    ) == Counter((row.doc_id, row.size) for row in plan_rows for _ in range(row.copies))


def test_heavily_duplicated_row_is_replicated_across_partitions(spark):
    docs = documents(
        spark,
        [(None, "said again", "a")] * 333 + [(1, "once", "a")],
        SOURCE_DOCUMENT_SCHEMA,
    )
    sizes_df = mixing.measure_document_sizes(docs)
    targets_df = mixing.compute_source_targets(
        sizes_df, make_df(spark, WEIGHT_SCHEMA, [("a", 1.0)]), share=3
    )
    mixed_df = mixing.apply_mix(
        docs, mixing.plan_mix(sizes_df, targets_df), copies_per_task=100
    )
    output_rows = mixed_df.select("doc_id", spark_partition_id()).collect()
    assert mixed_df.columns == docs.columns
    assert Counter(doc_id for doc_id, _ in output_rows) == {None: 999, 1: 3}
    assert max(Counter(partition_id for _, partition_id in output_rows).values()) <= 500


def test_empty_input_produces_empty_mix(spark):
    assert mixing.mix_sources(
        documents(spark, [], SOURCE_DOCUMENT_SCHEMA),
        make_df(spark, WEIGHT_SCHEMA, [("a", 1.0)]),
    ).isEmpty()


def test_report_applies_cyclic_source_weights(spark):
    report = queries.source_mix(spark, data_dir("sf0.001")).collect()
    sizes = {
        doc["doc_id"]: len(split_words(doc["text"])) for doc in load_sample_documents()
    }
    sources = sorted({(row.source, row.source_size, row.target) for row in report})
    uncapped_targets_per_weight = [
        target / (i % 3 + 1)
        for i, (_, size, target) in enumerate(sources)
        if target < 3 * size
    ]
    assert {row.doc_id: row.size for row in report} == sizes
    assert sum(target for _, _, target in sources) == pytest.approx(sum(sizes.values()))
    assert min(uncapped_targets_per_weight) == pytest.approx(
        max(uncapped_targets_per_weight)
    )
    assert all(row.taken == row.copies * row.size <= 3 * row.size for row in report)
    assert_balanced(report)
    for source, _, target in sources:
        sampled_words = sum(row.taken for row in report if row.source == source)
        assert sampled_words == pytest.approx(target, rel=0.02)
