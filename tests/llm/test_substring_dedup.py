import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from formcast.llm import queries
from formcast.llm.batches import sizes_to_offsets
from formcast.llm.fm_index import FMIndex, WaveletTree
from formcast.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
    split_words,
)
from tests.support import data_dir, get_executed_plan
from tests.support import settings as spark_settings

SEQUENCES = st.lists(st.lists(st.integers(0, 2), max_size=25), min_size=1, max_size=6)


def reference_substring_dedup(rows, window):
    """Return (doc_id, word count, removed word count, retained text) for each row."""

    def sort_key(row):
        signed_hash = (xxh64_intdigest(row[1].encode(), 42) + 2**63) % 2**64
        return row[0] is None, row[0] or 0, signed_hash

    seen, results = set(), {}
    for row in sorted({(doc_id, text or "") for doc_id, text in rows}, key=sort_key):
        words, removed = split_words(row[1]), set()
        for start in range(len(words) - window + 1):
            if tuple(words[start : start + window]) in seen:
                removed.update(range(start, start + window))
            seen.add(tuple(words[start : start + window]))
        retained_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results[row] = (row[0], len(words), len(removed), retained_text)
    return [results[doc_id, text or ""] for doc_id, text in rows]


def assert_matches_brute_force(spark, rows, window, **options):
    actual = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    assert Counter(
        (row.doc_id, row.n_words, row.n_removed, b" ".join(split_words(row.text)))
        for row in actual
    ) == Counter(reference_substring_dedup(rows, window))


def flatten_with_offsets(sequences):
    return np.array(sum(sequences, []), int), sizes_to_offsets(
        np.array(list(map(len, sequences)))
    )


def test_wavelet_tree_ranks_every_symbol_at_every_position():
    symbols = np.random.default_rng(0).integers(0, 11, 128)
    tree = WaveletTree(symbols, 13)
    positions = np.arange(129)
    for symbol in range(13):
        expected = (symbols < symbol).sum() + sizes_to_offsets(symbols == symbol)
        assert (
            tree.sorted_rank(np.full(129, symbol), positions).tolist()
            == expected.tolist()
        )


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(1, 8), st.integers(-5, 80))
def test_matching_statistics_match_brute_force(
    indexed, unindexed, depth, position_limit
):
    symbols, offsets = flatten_with_offsets(indexed)
    query_sequences = [*unindexed, *indexed, [3, 0]]
    limits = [position_limit] * len(unindexed) + offsets[:-1].tolist() + [1000]
    first_positions = {}
    for sequence, offset in zip(indexed, offsets):
        for start in range(len(sequence)):
            for length in range(1, depth + 1):
                first_positions.setdefault(
                    tuple(sequence[start : start + length]), offset + start
                )

    def longest_match_length(suffix, limit):
        prefixes = (tuple(suffix[:length]) for length in range(1, depth + 1))
        return max(
            (
                len(prefix)
                for prefix in prefixes
                if first_positions.get(prefix, limit) < limit
            ),
            default=0,
        )

    index = FMIndex(symbols, offsets, 4, depth)
    assert index.matching_statistics(
        *flatten_with_offsets(query_sequences), np.array(limits)
    ).tolist() == [
        longest_match_length(sequence[start:], limit + start)
        for sequence, limit in zip(query_sequences, limits)
        for start in range(len(sequence))
    ]


def test_removes_later_occurrences_and_preserves_whitespace(spark):
    rows = [
        (2, " x\ny a  b\tc d z\n"),
        (1, "a b c d"),
        (3, "p q p q p q p r"),
        (4, "a b x c d"),
    ]
    deduplicated_df = remove_repeated_passages(documents(spark, rows), window=3)
    assert sorted(deduplicated_df.collect()) == [
        (1, "a b c d", 4, 0, []),
        (2, " x\ny z\n", 7, 4, [(2, 6)]),
        (3, "p q r", 8, 5, [(2, 7)]),
        (4, "a b x c d", 5, 0, []),
    ]


def test_edge_case_rows_match_brute_force(spark):
    assert_matches_brute_force(spark, make_edge_case_documents(), 20)
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_removes_repeats_within_short_periodic_texts(spark):
    cases = [(period, length) for period in range(1, 25) for length in (21, 25, 33, 60)]
    rows = [
        (
            doc_id,
            " ".join(f"{doc_id}.{position % period}" for position in range(length)),
        )
        for doc_id, (period, length) in enumerate(cases)
    ]
    assert_matches_brute_force(spark, rows, 20)


def test_frequent_passage_is_deduplicated_across_shards(spark):
    rng = random.Random(0)
    passage = generate_text(0, 400).split()

    def make_variant():
        start = rng.randrange(100)
        mutated_words = (
            word if rng.random() > 0.02 else "changed" for word in passage[start:]
        )
        return rng.choice([" ", "\n", "  "]).join(mutated_words)

    rows = [
        (n, generate_text(n, rng.randrange(40)) + make_variant() * (n % 4 > 0))
        for n in range(1, 90)
    ]
    assert_matches_brute_force(spark, [*rows, *rows[:5]], 20, shard_words=2000)


def test_heavily_duplicated_rows_get_identical_results(spark):
    passage = generate_text(0, 50)
    first = (3, generate_text(1, 30) + passage)
    later = (None, passage + generate_text(2, 30))
    rows = (
        [first] * 100 + [later] * 200 + [(5, passage)] * 2 + [(1, generate_text(3, 40))]
    )
    assert_matches_brute_force(spark, rows, 20)


@pytest.mark.parametrize("window", [1, 12])
def test_two_word_vocabulary_matches_brute_force(spark, window):
    rows = [(n, generate_text(n, 10 * n, vocabulary=2)) for n in range(40)]
    assert_matches_brute_force(spark, rows, window, shard_words=5000)


def test_report_matches_brute_force_and_shuffles_texts_once(spark):
    rows = [(doc["doc_id"], doc["text"]) for doc in load_sample_documents("sf0.01")]
    expected = [
        (*fields, hashlib.sha256(retained_text).hexdigest())
        for *fields, retained_text in reference_substring_dedup(rows, 20)
    ]
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        report = queries.repeated_passages(spark, data_dir("sf0.01"))
        assert "ReusedExchange" in get_executed_plan(report)
        assert sorted(report.collect()) == sorted(expected)
