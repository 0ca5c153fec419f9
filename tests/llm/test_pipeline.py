import hashlib
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from formcast.sources.scratch import materialize
from tests.llm.corpora import (
    LABELLED_DOCUMENT_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tests.support import make_arrow_table, data_dir


def test_every_stage_takes_effect_with_edge_case_rows(spark):
    clean_rows = [
        (n, generate_text(n + 10, 200), "xx", "abc"[n % 3]) for n in range(30)
    ]
    long_text = generate_text(99, 3000)
    injected_rows = [
        (40, clean_rows[0][1], None, "a"),
        (41, long_text, "xx", "b"),
        (42, long_text.upper(), "xx", None),
        (43, "1 2 3 ...", "xx", "a"),
    ]
    edge_case_rows = [(*row, "xx", None) for row in make_edge_case_documents()]
    docs = documents(
        spark, [*clean_rows, *injected_rows, *edge_case_rows], LABELLED_DOCUMENT_SCHEMA
    )
    columns, id_counts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, "unused"))
        id_counts[name] = Counter(row.doc_id for row in docs.select("doc_id").collect())

    def get_retained_ids(stage_name):
        return {doc_id for doc_id in id_counts[stage_name] if doc_id in range(100)}

    assert get_retained_ids("language_id") == {*range(30), 40, 41, 42}
    assert get_retained_ids("exact_dedup") == {*range(1, 30), 40, 41, 42}
    assert get_retained_ids("simhash_dedup") == {*range(1, 30), 40, 41}
    assert (id_counts["language_id"][2000], id_counts["exact_dedup"][2000]) == (3, 2)
    assert id_counts["source_mix"].keys() <= id_counts["simhash_dedup"].keys()
    assert (
        id_counts["source_mix"][41] == 3 and id_counts["bpe"] == id_counts["source_mix"]
    )


def test_language_filter_keeps_unlabelled_corpus(spark):
    docs = documents(spark, [(1, "some words", None, None)], LABELLED_DOCUMENT_SCHEMA)
    assert corpus_pipeline.filter_languages(spark, docs, "unused").count() == 1


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    pq.write_table(
        make_arrow_table(LABELLED_DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_sample_corpus_is_deduplicated_and_tokenized(spark):
    texts = {doc["doc_id"]: doc["text"].encode() for doc in load_sample_documents()}
    rows = corpus_pipeline.run(spark, data_dir("sf0.001")).collect()
    copies = Counter(row.doc_id for row in rows)
    assert len({texts[doc_id] for doc_id in copies}) == len(copies) > len(texts) / 2
    assert max(copies.values()) <= 3
    assert all(
        row.decoded_sha256 == hashlib.sha256(texts[row.doc_id]).hexdigest()
        for row in rows
    )
