import hashlib
import random
import sys
from collections import Counter

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from pyspark.sql.functions import col, lit

from formcast.llm import bpe, queries
from formcast.llm.merge_tree import MergeRules
from formcast.llm.pieces import SPLIT_PATTERN
from formcast.llm.word_cache import WordCache
from tests.llm.corpora import (
    EDGE_CASE_BATCHES,
    documents,
    make_edge_case_documents,
    load_sample_documents,
)
from tests.support import data_dir, make_df

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "expected",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


def reference_bpe_merge(piece, ranks):
    parts = [bytes([byte]) for byte in piece]
    while True:
        pairs = [left + right for left, right in zip(parts, parts[1:])]
        candidates = [
            (ranks[pair], index) for index, pair in enumerate(pairs) if pair in ranks
        ]
        if not candidates:
            return [ranks[part] for part in parts]
        index = min(candidates)[1]
        parts[index : index + 2] = [pairs[index]]


@pytest.mark.parametrize("seed", range(5))
def test_merge_tree_matches_linear_scan_across_widths(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)})
    rng.shuffle(tokens)
    ranks = SINGLE_BYTE_RANKS | {
        token: 256 + index for index, token in enumerate(tokens)
    }
    pieces = [
        bytes(rng.choices(b"ab", k=size))
        for size in (*range(70), 127, 128, 129, 256, 400)
    ]
    merged = MergeRules(ranks).merge(pa.array(pieces)).to_pylist()
    assert merged == [reference_bpe_merge(piece, ranks) for piece in pieces]


def test_merges_leftmost_pair_first_on_ties():
    rules = MergeRules(SINGLE_BYTE_RANKS | {b"aa": 256})
    merged = rules.merge(pa.array([b"aaa", b"a" * 201]))
    assert merged.to_pylist() == [[256, 97], [256] * 100 + [97]]


def test_exact_vocabulary_match_needs_no_intermediate_merges():
    vocabulary = bpe.Vocabulary(SINGLE_BYTE_RANKS | {b"abc": 256})
    assert vocabulary.encode(pa.array(["abc", "abcd"])).to_pylist() == [
        [256],
        [97, 98, 99, 100],
    ]


@settings(deadline=None, max_examples=150)
@given(EDGE_CASE_BATCHES)
def test_word_splitting_preserves_token_ids(vocabulary, library, texts):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [library.encode_ordinary(text) for text in texts]


def test_pretokenization_matches_tiktoken_for_all_assigned_characters(
    vocabulary, library
):
    characters = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode)))
    )
    # The apostrophe is grouped with a preceding symbol, but starts a contraction after a letter or digit.
    texts = [f"{character}'s" for character in characters]
    encoded = vocabulary.encode(pa.array(texts)).to_pylist()
    assert not [
        text
        for text, ids in zip(texts, encoded)
        if ids != library.encode_ordinary(text)
    ]


def test_small_merge_batches_preserve_token_ids(monkeypatch, vocabulary, library):
    monkeypatch.setattr(bpe, "_WORD_BYTES_AT_ONCE", 16)
    texts = [text or "" for _, text in make_edge_case_documents()]
    encoded = bpe.Vocabulary(vocabulary.ranks).encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(library.encode_ordinary, texts))


def test_full_cache_still_encodes_new_words():
    def encode_code_points(words):
        return pa.array(
            [list(map(ord, word)) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode_code_points, capacity=60)
    for text in ("a b", "b c d e f g h", "a h z"):
        assert cache.encode(pa.array([text])).to_pylist() == [list(map(ord, text))]


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary, library):
    rows = make_edge_case_documents()
    encoded_df = bpe.encode(documents(spark, rows), vocabulary)
    assert Counter(
        (row.doc_id, tuple(row.ids)) for row in encoded_df.collect()
    ) == Counter(
        (doc_id, tuple(library.encode_ordinary(text or ""))) for doc_id, text in rows
    )
    decoded_rows = bpe.decode(encoded_df, vocabulary).collect()
    assert Counter(
        (row.doc_id, row.decoded.decode()) for row in decoded_rows
    ) == Counter((doc_id, text or "") for doc_id, text in rows)


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    # Deliberately invalid UTF-8.
    malformed_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xff").alias("text")
    )
    result_df = bpe.encode(
        malformed_df.withColumn("text", col("text").cast("string")), vocabulary, True
    )
    assert result_df.first().decoded.decode() == "a\ufffd"


def test_empty_input_and_null_ids_yield_empty_output(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).count() == 0
    null_ids_df = make_df(spark, "doc_id long, ids array<int>", [(1, None)])
    assert bpe.decode(null_ids_df, vocabulary).first().decoded == b""


def test_rejects_incomplete_vocabulary_and_out_of_range_ids(vocabulary):
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[10**6]], pa.list_(pa.int32())))


def test_report_digests_match_tiktoken(spark, library):
    def build_expected_row(doc):
        ids = library.encode_ordinary(doc["text"])
        digests = (
            hashlib.sha256(text.encode())
            for text in (",".join(map(str, ids)), doc["text"])
        )
        return (doc["doc_id"], len(ids), *(digest.hexdigest() for digest in digests))

    report = queries.bpe_round_trip(spark, data_dir("sf0.001")).collect()
    assert sorted(report) == sorted(map(build_expected_row, load_sample_documents()))
