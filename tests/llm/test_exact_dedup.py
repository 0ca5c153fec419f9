import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from formcast.llm import queries
from formcast.llm.exact_dedup import (
    chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
    build_chunk_recipes,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    has_no_python_udfs,
    load_sample_documents,
)
from tests.support import data_dir, get_executed_plan, make_df, settings

LONG_TEXT = generate_text(0, 6000)
ROWS = [
    *make_edge_case_documents(),
    *((doc_id, generate_text(doc_id % 25, 300)) for doc_id in range(60)),
    *((doc_id, "a third of all rows") for doc_id in range(100, 150)),
    (200, LONG_TEXT),
    (201, LONG_TEXT),
    (202, LONG_TEXT + " "),
    (203, LONG_TEXT.replace("w7 ", "W7 ", 1)),
    (204, "\n".join(reversed(LONG_TEXT.split("\n")))),
]


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for ids in ids_by_text.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        expected.update(
            (doc_id, ids[0], len(ids), not index) for index, doc_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize("hash_bits", [64, 2])
def test_duplicate_groups_are_exact_despite_chunk_hash_collisions(spark, hash_bits):
    actual = find_exact_duplicates(documents(spark, ROWS), hash_bits).collect()
    assert Counter(row[:4] for row in actual) == reference_exact_dedup(ROWS)


def test_distinguishes_texts_by_invalid_utf8_bytes(spark):
    # Deliberately invalid UTF-8, plus valid texts that it could be confused with.
    texts = [b"a\xff", b"a\xfe", "a\ufffd".encode(), b"61FF", b"a\xff"]
    docs_df = make_df(spark, "doc_id long, text binary", enumerate(texts))
    result_df = find_exact_duplicates(
        docs_df.withColumn("text", col("text").cast("string"))
    )
    assert dict(result_df.select("doc_id", "keep_id").collect()) == {
        0: 4,
        1: 1,
        2: 2,
        3: 3,
        4: 4,
    }


def test_chunking_is_lossless_and_stable_under_insertion(spark):
    rows = [
        *make_edge_case_documents(),
        (0, LONG_TEXT),
        (1, "a new first line\n" + LONG_TEXT),
        (2, "same\n" * 50_000),
    ]
    docs_df = documents(spark, rows).filter(col("text").isNotNull())
    chunked_rows = docs_df.select(
        "doc_id", "text", chunks(col("text")).alias("pieces")
    ).collect()
    for row in chunked_rows:
        assert "".join(row.pieces) == row.text
        assert all(0 < len(chunk) <= 64 * 1025 for chunk in row.pieces)
    chunks_by_id = {row.doc_id: row.pieces for row in chunked_rows}
    assert len(chunks_by_id[0]) > 20
    assert len(set(chunks_by_id[1]) - set(chunks_by_id[0])) == 1


@pytest.mark.parametrize("script", ["words", "sentences", "ideographs"])
def test_chunking_without_newlines_is_stable_under_insertion(spark, script):
    words = generate_text(3, 40_000).split()
    line = {
        "words": " ".join(words),
        "sentences": generate_text(3, 40_000).replace("\n", ". "),
        "ideographs": "".join(chr(0x4E00 + int(word[1:])) for word in words),
    }[script]
    docs_df = documents(spark, [(0, line), (1, "x" + line)])
    chunks_by_id = dict(docs_df.select("doc_id", chunks(col("text"))).collect())
    assert "".join(chunks_by_id[0]) == line and len(chunks_by_id[0]) > 50
    assert len(set(chunks_by_id[1]) - set(chunks_by_id[0])) <= 2


def test_dedup_keeps_one_row_per_text_and_preserves_columns(spark):
    docs_df = documents(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        doc_id
        for doc_id, _, _, is_retained in reference_exact_dedup(ROWS).elements()
        if is_retained
    ]
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(expected)
    assert has_no_python_udfs(deduped_df) and has_no_python_udfs(
        build_chunk_recipes(docs_df)
    )


def test_dedup_shuffles_retained_documents_once(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_executed_plan(drop_exact_duplicates(documents(spark, ROWS)))
    assert "Exchange" not in plan[plan.index("SortMergeJoin") : plan.index("Window")]


def test_empty_input_yields_no_duplicate_groups(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_report_matches_reference_on_sample_corpus(spark):
    texts_by_id = {doc["doc_id"]: doc["text"] for doc in load_sample_documents()}
    report = queries.exact_copies(spark, data_dir("sf0.001")).collect()
    assert Counter(row[:4] for row in report) == reference_exact_dedup(
        texts_by_id.items()
    )
    for row in report:
        assert (
            row.text_sha256
            == hashlib.sha256(texts_by_id[row.doc_id].encode()).hexdigest()
        )
