"""Test the n-gram model against a dictionary-based reference. All texts are synthetic."""

import math
import zlib
from collections import Counter, defaultdict

import hypothesis
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from formcast.llm import elias_fano, ngram_scoring, queries
from formcast.llm.ngram_model import NgramModel, NgramSettings, train_ngram_model
from formcast.llm.ngram_routing import WindowSample
from formcast.llm.ngram_scoring import train_and_score, score_documents
from formcast.llm.ngram_trie import PROBABILITIES, quantise
from formcast.llm.packing import factorize_entries, pack_runs, unpack_runs
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
    split_words,
)
from tests.support import data_dir

START, END = "start", "end"
# Skewed input: one bigram dominates these texts and is followed by many distinct words.
REPETITIVE_DOCUMENTS = [
    (n, "".join(f"of the w{n * k % 701} " for k in range(150))) for n in range(300, 312)
]
CORPUS = [*((n, generate_text(n, 120, 60)) for n in range(40)), *REPETITIVE_DOCUMENTS]


class ReferenceNgramModel:
    """Interpolated absolute discounting, with ``stored`` simulating probability quantisation."""

    def __init__(
        self, texts, order, stored=lambda value: PROBABILITIES[quantise(value)]
    ):
        self.order, self.stored = order, stored
        self.after = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for length in range(len(history) + 1):
                    self.after[history[len(history) - length :]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        count_of_counts = Counter(
            (len(c), n) for c, counts in self.after.items() for n in counts.values()
        )
        self.discounts = [
            (count_of_counts[n, 1] + 1)
            / (count_of_counts[n, 1] + 2 * count_of_counts[n, 2] + 2)
            for n in range(order)
        ]

    def steps(self, text):
        tokens = [START, *(word.lower() for word in split_words(text)), END]
        for i in range(1, len(tokens)):
            yield tuple(tokens[max(0, i - self.order + 1) : i]), tokens[i]

    def chance(self, history, token):
        counts = self.after.get(history, Counter())
        total = self.totals.get(history, 0)
        if not history:
            return (counts[token] + 1) / (total + len(counts) + 1)
        backoff_prob = self.chance(history[1:], token)
        discount = self.discounts[len(history)]
        if not counts:
            return backoff_prob
        discounted_prob = (
            self.stored((counts[token] - discount) / total) if token in counts else 0
        )
        return (
            discounted_prob + self.stored(discount * len(counts) / total) * backoff_prob
        )

    def report(self, text):
        ngram_counts = Counter(self.steps(text)).items()
        return (
            sum(count for _, count in ngram_counts),
            sum(count for (_, token), count in ngram_counts if token in self.after[()]),
            sum(
                count * math.log10(self.chance((), token))
                for (_, token), count in ngram_counts
            ),
            sum(
                count * math.log10(self.chance(*ngram)) for ngram, count in ngram_counts
            ),
        )


def assert_scores_match_reference(scores_df, reference_model, rows):
    def sort_rows(score_rows):
        return sorted(
            score_rows, key=lambda row: (row[0] is None, row[0] or 0, *row[1:])
        )

    expected = sort_rows(
        (doc_id, *reference_model.report(text)) for doc_id, text in rows
    )
    actual = sort_rows(tuple(row) for row in scores_df.collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-9
    )


@hypothesis.given(
    st.lists(st.integers(0, 40) | st.integers(0, 2**60), min_size=1, max_size=300),
    st.lists(st.integers(0, 2**62), max_size=20),
)
def test_elias_fano_access_and_search_match_sorted_array(numbers, extra_keys):
    values = np.sort(numbers)
    sequence = elias_fano.EliasFano(
        np.frombuffer(b"x" + elias_fano.encode(values), np.uint8)[1:]
    )
    search_keys = np.concatenate([values, values + 1, np.array(extra_keys, np.int64)])
    positions, is_equal = sequence.successor(search_keys)
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert positions.tolist() == np.searchsorted(values, search_keys).tolist()
    assert is_equal.tolist() == np.isin(search_keys, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(elias_fano.encode(values)) / len(values) < 10 + 2.1


def test_packed_runs_round_trip_and_wide_entries_factorize_without_collisions():
    table = np.random.default_rng(1).integers(0, 3, (4, 500)) << np.array(
        [[0], [40], [61], [7]]
    )
    packed = pa.table(pack_runs(table, np.array([0, 3, 3, 200, 210, 500])))
    assert np.array_equal(unpack_runs(packed, 4), table)
    table[2] >>= 20
    first_indices, ranks = factorize_entries(table)
    assert np.array_equal(table[:, first_indices], np.unique(table, axis=1))
    assert np.array_equal(table[:, first_indices[ranks]], table)


@pytest.mark.parametrize(
    "settings",
    [NgramSettings(), NgramSettings(2, 400, 2000), NgramSettings(4, 400, 2000)],
    ids=["one_shard", "pairs_in_many_shards", "four_words_in_many_shards"],
)
def test_scores_match_reference_model(spark, tmp_path, settings):
    rows = CORPUS + make_edge_case_documents()
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 4
    ]
    model, scores_df = train_and_score(
        documents(spark, rows), col("doc_id") % 4 != 0, str(tmp_path), settings
    )
    assert model.tokens == sum(len(split_words(text)) + 1 for text in training_texts)
    assert all(model.routing.crowded) == (model.routing.shards > 1)
    assert_scores_match_reference(
        scores_df, ReferenceNgramModel(training_texts, settings.order), rows
    )


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("n grams"))
    train_ngram_model(documents(spark, CORPUS), model_dir, NgramSettings(3, 400, 2000))
    return NgramModel.load(spark, model_dir)


@pytest.mark.parametrize("mounted", [True, False])
def test_saved_model_scores_unseen_texts_and_splits_hot_shards_across_tasks(
    spark, model, monkeypatch, mounted
):
    monkeypatch.setattr(ngram_scoring, "_is_mounted", lambda *_: mounted)
    original_lanes = WindowSample.lanes
    lane_counts = {}

    def record_lanes(*args, **kwargs):
        lane_counts.update(original_lanes(*args, **kwargs))
        return lane_counts

    monkeypatch.setattr(WindowSample, "lanes", record_lanes)
    rows = [
        (n, generate_text(n + 35, 80, 90) + " never seen" * 100) for n in range(30)
    ] + REPETITIVE_DOCUMENTS[:1]
    scores_df = score_documents(documents(spark, rows), model)
    assert_scores_match_reference(
        scores_df, ReferenceNgramModel([text for _, text in CORPUS], 3), rows
    )
    assert max(lane_counts.values()) > 5


def test_hot_bigram_is_distributed_across_shards(spark, model):
    sizes = [len(row.trie) for row in model.tries(spark).collect()]
    assert len(sizes) == model.routing.shards > 20 and max(sizes) < 3 * np.mean(sizes)


def test_quantised_probabilities_sum_to_approximately_one():
    texts = [text for _, text in CORPUS]
    exact = ReferenceNgramModel(texts, 3, stored=float)
    quantised = ReferenceNgramModel(texts, 3)
    tokens = [*exact.after[()], "unknown"]
    for history in [(START,), (b"of", b"the"), (b"w0", b"w1"), ("unknown", b"w3")]:
        assert sum(exact.chance(history, token) for token in tokens) == pytest.approx(1)
        assert sum(
            quantised.chance(history, token) for token in tokens
        ) == pytest.approx(1, abs=0.05)


def test_multi_megabyte_text_is_scored_without_truncation(spark, tmp_path):
    rows = [(1, generate_text(5, 2000) * 400), (2, generate_text(6, 50))]
    settings = NgramSettings(block_bytes=1 << 20)
    _, scores_df = train_and_score(
        documents(spark, rows), lit(True), str(tmp_path), settings
    )
    assert_scores_match_reference(
        scores_df, ReferenceNgramModel([text for _, text in rows], 3), rows
    )


def test_empty_model_scores_zero_and_empty_input_has_no_scores(spark, tmp_path):
    model, scores_df = train_and_score(documents(spark, []), lit(True), str(tmp_path))
    assert scores_df.count() == 0
    assert score_documents(documents(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0, 0)
    ]


def test_trigram_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    texts = {doc["doc_id"]: doc["text"] for doc in load_sample_documents("sf0.01")}
    report = (
        queries.trigram_scores(spark, data_dir("sf0.01")).toPandas().set_index("doc_id")
    )
    held_out_ids = [doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2]
    training_rows = report[~report.held_out]
    assert sorted(report.index[report.held_out]) == sorted(held_out_ids)
    assert report.n_tokens.to_dict() == {
        n: len(split_words(text)) + 1 for n, text in texts.items()
    }
    assert set(report.train_tokens) == {training_rows.n_tokens.sum()}
    assert (training_rows.n_known == training_rows.n_tokens).all()
    assert report.score[held_out_ids].sum() > report.base_score[held_out_ids].sum()
