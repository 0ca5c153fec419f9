import math
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from formcast.llm import queries
from formcast.llm.batches import sizes_to_offsets
from formcast.llm.block_max_wand import TopKHits, PostingLists
from formcast.llm.search import build_index, search
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tests.support import data_dir

QUERY_SCHEMA = "query_id long, text string"


def count_terms(text):
    return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def brute_force_search(rows, query_rows, k):
    term_counts = [(doc_id, count_terms(text)) for doc_id, text in rows]
    doc_frequency = Counter(term for _, terms in term_counts for term in terms)
    mean_length = sum(terms.total() for _, terms in term_counts) / len(rows)

    def bm25_score(query, terms):
        length_norm = 1.2 * (0.25 + 0.75 * terms.total() / mean_length)
        return math.fsum(
            query[term]
            * math.log(
                1
                + (len(rows) - doc_frequency[term] + 0.5) / (doc_frequency[term] + 0.5)
            )
            * (terms[term] * 2.2 / (terms[term] + length_norm))
            for term in query.keys() & terms.keys()
        )

    def get_top_k(query):
        hits = [(doc_id, bm25_score(query, terms)) for doc_id, terms in term_counts]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        return [(doc_id, pytest.approx(score)) for doc_id, score in hits[:k] if score]

    return {
        query_id: hits
        for query_id, text in query_rows
        if (hits := get_top_k(count_terms(text)))
    }


def collect_ranked_hits(hits_df):
    ranked = defaultdict(list)
    for hit in hits_df.orderBy("rank").collect():
        ranked[hit.query_id].append((hit.doc_id, hit.score))
    return ranked


@pytest.mark.parametrize("k", [1, 10, 6000])
def test_pruning_skips_postings_but_preserves_hits_and_ties(k):
    rng = np.random.default_rng(k)
    density = np.geomspace(0.002, 0.9, 40)[:, None]
    impacts = rng.integers(1, 4, (40, 5000)) * (rng.random((40, 5000)) < density) / 3
    doc_ids = rng.permutation(5000)
    term_ids, doc_indices = np.nonzero(impacts)
    offsets = sizes_to_offsets(np.bincount(term_ids))
    postings = PostingLists(
        doc_ids, offsets, doc_indices, impacts[term_ids, doc_indices]
    )
    total_postings = 0
    for size in (0, 1, 2, *[6] * 30, 40):
        terms = np.sort(rng.choice(40, size, replace=False))
        weights = -np.log(density[terms, 0])
        scores = sum((impacts[terms].T * weights).T, np.zeros(5000))
        top_indices = [i for i in np.lexsort((doc_ids, -scores))[:k] if scores[i]]
        hits = postings.search(terms, weights, TopKHits(), k)
        assert (hits.doc_ids.tolist(), hits.scores.tolist()) == (
            doc_ids[top_indices].tolist(),
            scores[top_indices].tolist(),
        )
        total_postings += np.count_nonzero(impacts[terms])
    assert (
        postings.touched == total_postings
        if k > 5000
        else postings.touched < total_postings / 2
    )


def test_score_threshold_from_other_shards_prunes_more_and_keeps_ties():
    impacts = np.where(np.arange(4096) < 512, 2.0, 1.0)
    impacts[[7, 3000]] = 3, 2

    def search_with_threshold(threshold):
        postings = PostingLists(
            np.arange(4096), np.array([0, 4096]), np.arange(4096), impacts
        )
        hits = postings.search(
            np.zeros(1, int), np.ones(1), TopKHits(floor=threshold), 1000
        )
        return hits.doc_ids.tolist(), postings.touched

    assert search_with_threshold(0)[1] == 4096
    assert search_with_threshold(2) == ([7, *range(7), *range(8, 512), 3000], 1024)
    assert search_with_threshold(3.5) == ([], 0)


@pytest.mark.parametrize("early_every", [1, 2, 8])
def test_merged_shard_and_query_block_results_match_brute_force(
    spark, monkeypatch, early_every
):
    monkeypatch.setattr("formcast.llm.search._EARLY_EVERY", early_every)
    rows = [
        *make_edge_case_documents(),
        *((n, generate_text(n, 5 + n % 90)) for n in range(1, 700)),
    ]
    rows += [(n, "w1 w399 copy") for n in range(3000, 3300)]
    query_rows = [
        *enumerate(text for _, text in rows[:30]),
        (None, "COPY, copy"),
        (-1, "unheard of"),
    ]
    index = build_index(documents(spark, rows), shard_terms=2000)
    hits_df = search(
        index, documents(spark, query_rows, QUERY_SCHEMA), k=7, block_terms=120
    )
    assert index.shard_count > 10 and index.documents == len(rows)
    assert collect_ranked_hits(hits_df) == brute_force_search(rows, query_rows, 7)


@pytest.mark.parametrize(
    ("rows", "asked"), [([], [(1, "a")]), ([(1, None)], [(1, "a")]), ([(1, "a")], [])]
)
def test_empty_index_or_query_set_returns_no_hits(spark, rows, asked):
    assert search(
        build_index(documents(spark, rows)), documents(spark, asked, QUERY_SCHEMA)
    ).isEmpty()


def test_report_matches_brute_force(spark):
    rows = [(doc["doc_id"], doc["text"]) for doc in load_sample_documents("sf0.01")]
    query_rows = [row for row in rows if row[0] % 100 == 0]
    report = queries.similar_documents(spark, data_dir("sf0.01"))
    assert collect_ranked_hits(report) == brute_force_search(rows, query_rows, 10)
