"""Test the divergence audit against a pure-Python reference. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from formcast.llm.divergence import SourceProfiles
from tests.llm.corpora import (
    LABELLED_DOCUMENT_SCHEMA,
    documents,
    make_edge_case_documents,
)

SYLLABLES = ["ka", "Lo", "é", "É", "東", "\U0001d11e", "～", "z"]


def make_corpus():
    rng = random.Random(4)

    def generate_source_text(source_index):
        terms = (
            "".join(rng.choices(SYLLABLES[source_index % 3 :], k=2)) for _ in range(25)
        )
        return "".join(term + rng.choice(" ,_7@[`{\n") for term in terms)

    rows = [
        (n, generate_source_text(n % 9), rng.choice(["a", "b"]), f"s{n % 9}")
        for n in range(120)
    ]
    rows += [(7, "the same row again", "a", "s0")] * 60
    for n, row in enumerate(make_edge_case_documents()):
        rows.append((*row, [None, ""][n % 2], [None, "", "x"][n % 3]))
    return rows + [
        (1, "1 2", "a", "mute"),
        (2, "rare", "few", "p"),
        (3, None, "few", "q"),
    ]


def reference_divergence_audit(rows, min_documents, top):
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        lowercase_text = (text or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowercase_text)
        term_counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_smoothed_freqs(lang, counts):
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        total = sum(counts[term] + 5 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}

    def rank_by_score(group_key, scores):
        sorted_items = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [
            (*group_key, item, scores[item], rank)
            for rank, item in enumerate(sorted_items, start=1)
        ]

    distances, typical_terms = [], []
    for (lang, source), counts in term_counts.items():
        counts_by_source = {
            name: other
            for (other_lang, name), other in term_counts.items()
            if other_lang == lang
        }
        source_freqs, lang_freqs = compute_smoothed_freqs(
            lang, counts
        ), compute_smoothed_freqs(lang, sum(counts_by_source.values(), Counter()))
        other_freqs = {
            name: compute_smoothed_freqs(lang, other)
            for name, other in counts_by_source.items()
            if name != source
        }
        l1_distances = {
            name: sum(abs(source_freqs[t] - other[t]) for t in source_freqs)
            for name, other in other_freqs.items()
        }
        excess_freqs = {
            t: source_freqs[t] - lang_freqs[t]
            for t in source_freqs
            if counts[t] and source_freqs[t] > lang_freqs[t]
        }
        distances += rank_by_score((lang, source), l1_distances)
        typical_terms += rank_by_score((lang, source), excess_freqs)[:top]
    return sorted(distances), sorted(typical_terms)


@pytest.mark.parametrize("digest_bits, tiles", [(64, ()), (7, (3, 10)), (1, (1, 1000))])
def test_reports_match_reference_despite_hash_collisions(spark, digest_bits, tiles):
    rows = make_corpus()
    profiles = SourceProfiles.of(
        documents(spark, rows, LABELLED_DOCUMENT_SCHEMA), 3, digest_bits=digest_bits
    )
    expected_distances, expected_terms = reference_divergence_audit(rows, 3, top=6)
    assert sorted(profiles.distances(*tiles).collect()) == expected_distances
    assert sorted(profiles.typical_terms(6).collect()) == expected_terms
    assert ("few", "p", "q", 0, 1) in expected_distances
    assert profiles.spellings.filter("variant > 1").isEmpty() == (digest_bits == 64)
    assert "term" not in profiles.shares.columns


def test_multi_megabyte_text_counts_as_one_document(spark):
    rows = [(1, "often alone " * 400_000, "a", "p")]
    rows += [(2, "often too", "a", "q"), (3, "too", "a", "q")]
    profiles = SourceProfiles.of(
        documents(spark, rows, LABELLED_DOCUMENT_SCHEMA), min_documents=2
    )
    reports = profiles.distances(), profiles.typical_terms()
    assert tuple(
        sorted(report_df.collect()) for report_df in reports
    ) == reference_divergence_audit(rows, 2, top=50)


def test_empty_corpus_yields_empty_reports(spark):
    profiles = SourceProfiles.of(documents(spark, [], LABELLED_DOCUMENT_SCHEMA))
    assert profiles.distances().count() == profiles.typical_terms().count() == 0
