"""Test token alignment against both tokenizer libraries on unsplit texts. All texts are synthetic."""

import hashlib
import random
import re
from collections import Counter
from functools import cache
from itertools import pairwise

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from formcast.llm import queries
from formcast.llm.alignment import (
    TokenizerPair,
    align_tokens,
    count_pairs,
    with_support,
)
from formcast.llm.json_tokenizer import JsonTokenizer
from formcast.sources.scratch import materialize
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tests.support import data_dir

TEXT_FRAGMENTS = [
    *"  \n\t\r\xa0\x85　'sa1.,é東🙂�",
    "the",
    " and",
    "<s>",
    "<0x41>",
    "<|endoftext|>",
]


@cache
def libraries():
    byte_tokenizer = Tokenizer.from_file(
        queries.get_tokenizer_path("byte_bpe_50k.json")
    )
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(
        queries.get_tokenizer_path("piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def tokenizers():
    return queries.load_tokenizer_pair()


def plain_alignment(text):
    """Compute reference token IDs, group starts and links from the token pair covering each byte."""
    byte_tokenizer, sp_tokenizer = libraries()
    b_ids = sp_tokenizer.encode(text or "")
    piece_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(sp_tokenizer.id_to_piece, b_ids)
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return [], [], [], []
    encoded = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    token_sequences = encoded.tokens, piece_bytes
    byte_to_token_maps = (
        [i for i, token in enumerate(tokens) for _ in token]
        for tokens in token_sequences
    )
    links = sorted(set(zip(*byte_to_token_maps, strict=True)))
    adjacent_links = pairwise([(-1, -1), *links])
    group_starts = [
        curr for prev, curr in adjacent_links if prev[0] < curr[0] and prev[1] < curr[1]
    ]
    return encoded.ids, b_ids, group_starts, links


def notation(a_ids, b_ids, group_starts, _):
    return ";".join(
        ",".join(map(str, a_ids[a_start:a_end]))
        + "|"
        + ",".join(map(str, b_ids[b_start:b_end]))
        for (a_start, b_start), (a_end, b_end) in pairwise(
            [*group_starts, (None, None)]
        )
    )


def reference_alignment_report(rows):
    alignments = [plain_alignment(text) for _, text in rows]
    pairs_by_doc = [
        [(a_ids[a], b_ids[b]) for a, b in links]
        for a_ids, b_ids, _, links in alignments
    ]
    doc_freqs = Counter(pair for doc_pairs in pairs_by_doc for pair in set(doc_pairs))
    max_doc_freqs = {
        a_id: count for (a_id, _), count in reversed(doc_freqs.most_common())
    }
    return [
        (
            doc_id,
            *map(len, alignment),
            notation(*alignment),
            sum(doc_freqs[pair] == max_doc_freqs[pair[0]] for pair in doc_pairs),
            sum(doc_freqs[pair] for pair in doc_pairs),
        )
        for (doc_id, _), alignment, doc_pairs in zip(rows, alignments, pairs_by_doc)
    ]


def test_ids_groups_and_links_match_reference(spark, tokenizers):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14))) for _ in range(3000)
    ]
    texts += ["a ▁ b", "▁", "ends in a blank ", "  "]
    aligned_rows = align_tokens(
        documents(spark, enumerate(texts)), tokenizers, details=True
    ).collect()
    assert len(aligned_rows) == len(texts)
    for row in aligned_rows:
        expected = plain_alignment(texts[row.doc_id])
        assert (row.a_ids, row.b_ids, row.group_starts, row.links) == expected
        assert row.groups == notation(*expected)
        assert (row.n_a == 0) == (texts[row.doc_id] == "" or "▁" in texts[row.doc_id])


@pytest.mark.parametrize("passage_bytes", [5, 64])
def test_alignment_is_independent_of_passage_size(spark, tokenizers, passage_bytes):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 80))) for _ in range(60)
    ]
    texts += [
        None,
        generate_text(1, 40) + " ▁ " + generate_text(2, 40),
        "x" * 300 + " y ",
        " " * 200,
        "a b " * 40,
    ]
    docs_df = documents(spark, enumerate(texts))
    actual = sorted(align_tokens(docs_df, tokenizers, True, passage_bytes).collect())
    assert actual == sorted(align_tokens(docs_df, tokenizers, details=True).collect())
    assert [row[-4:] for row in actual] == list(map(plain_alignment, texts))


@pytest.mark.parametrize("most_to_broadcast", [10**6, 0])
def test_support_matches_reference_with_and_without_broadcast(
    spark, tokenizers, most_to_broadcast
):
    rows = [
        *make_edge_case_documents(),
        (1, "not▁spelt"),
        *[(2, "said over and over")] * 30,
    ]
    aligned_df = materialize(align_tokens(documents(spark, rows), tokenizers))
    report_df = with_support(
        aligned_df, materialize(count_pairs(aligned_df)), most_to_broadcast
    )
    assert Counter(map(tuple, report_df.collect())) == Counter(
        reference_alignment_report(rows)
    )


def test_aligns_multi_megabyte_text_without_truncation(spark, tokenizers):
    passage = generate_text(1, 500) + "end"
    rows = [(1, passage), (2, " ".join([passage] * 1500))]
    short_row, long_row = sorted(
        align_tokens(documents(spark, rows), tokenizers).collect()
    )
    assert long_row[1:5] == tuple(1500 * len(part) for part in plain_alignment(passage))
    assert (
        long_row.groups == ";".join([short_row.groups] * 1500)
        and long_row.pairs == short_row.pairs
    )


def test_empty_corpus_yields_no_rows_and_zero_support(spark, tokenizers):
    empty_df = align_tokens(documents(spark, []), tokenizers)
    counts_df = materialize(count_pairs(empty_df))
    assert with_support(empty_df, counts_df).count() == 0
    (row,) = with_support(
        align_tokens(documents(spark, [(1, "a")]), tokenizers), counts_df
    ).collect()
    assert (row.n_links, row.n_best, row.count_sum) == (1, 0, 0)


def test_rejects_non_byte_level_tokenizer(tokenizers):
    lossy_tokenizer = JsonTokenizer.from_file(
        queries.get_tokenizer_path("word_bpe_49k.json")
    )
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(lossy_tokenizer, tokenizers.b)


def test_report_matches_reference_on_sample_corpus(spark):
    rows = [(doc["doc_id"], doc["text"]) for doc in load_sample_documents()]
    expected = [
        (*row[:5], *row[6:], row[5] and hashlib.sha256(row[5].encode()).hexdigest())
        for row in reference_alignment_report(rows)
    ]
    report_df = queries.tokenizer_alignment(spark, data_dir("sf0.001"))
    assert sorted(report_df.collect()) == sorted(expected)
