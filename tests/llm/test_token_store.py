import zlib
from collections import Counter
from functools import cache
from itertools import accumulate

import hypothesis
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from formcast.llm import queries
from formcast.llm.json_tokenizer import JsonTokenizer
from formcast.llm.token_store import read_token_store, write_token_store
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_BATCHES,
    documents,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tests.support import data_dir, settings

ROWS = make_edge_case_documents() + [
    (doc_id, generate_text(doc_id, 40)) for doc_id in range(300)
]
END_TOKEN_ID = 7


@cache
def library(name="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return JsonTokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def store(spark, tokenizer, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_store(
            documents(spark, ROWS), str(store_dir), tokenizer, END_TOKEN_ID
        )
    return store_dir


def test_heavily_duplicated_row_is_written_by_multiple_tasks(
    spark, tokenizer, tmp_path
):
    docs_df = documents(spark, [(None, "the same again")] * 900)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_store(docs_df, str(tmp_path), tokenizer, END_TOKEN_ID)
    doc_length = len(library()("the same again")) + 1
    rows = read_token_store(spark, str(tmp_path)).collect()
    assert sorted(row.start for row in rows) == list(
        range(0, 900 * doc_length, doc_length)
    )
    assert len(pq.read_table(next(tmp_path.glob("*/parts")))) == 3


def test_round_trip_returns_all_rows_in_order_with_contiguous_offsets(spark, store):
    rows = read_token_store(spark, str(store)).orderBy("start").collect()
    encode = library()
    assert Counter((row.doc_id, *row.ids) for row in rows) == Counter(
        (doc_id, *encode(text), END_TOKEN_ID) for doc_id, text in ROWS
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0))
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_doc_id_lookup_uses_predicate_pushdown(spark, store):
    rows_by_id = {
        row.doc_id: row for row in read_token_store(spark, str(store)).collect()
    }
    selected_df = read_token_store(spark, str(store), doc_ids=[250, 3, 999_999])
    assert sorted(selected_df.collect()) == [rows_by_id[3], rows_by_id[250]]
    assert (
        "LessThanOrEqual(first_id,250)" in selected_df._jdf.queryExecution().toString()
    )


def test_frame_decompresses_independently_and_is_smaller_with_dictionary(store):
    (version_dir,) = store.iterdir()
    dict_bytes = pq.read_table(version_dir / "dictionary")["content"][0].as_py()
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dict_bytes)
    ).decompress
    blocks = pq.read_table(version_dir / "blocks").to_pylist()
    (block,) = (block for block in blocks if 100 in block["doc_ids"])
    doc_index = block["doc_ids"].index(100)
    frame = block["frames"][slice(*block["frame_offsets"][doc_index : doc_index + 2])]
    assert len(blocks) > 1
    assert np.frombuffer(decompress(frame), "<u2").tolist() == [
        *library()(generate_text(100, 40)),
        END_TOKEN_ID,
    ]
    assert len(frame) < len(zstandard.compress(decompress(frame)))


def test_read_raises_on_dictionary_mismatch(spark, tokenizer, tmp_path):
    write_token_store(
        documents(spark, ROWS[-3:]), str(tmp_path), tokenizer, END_TOKEN_ID
    )
    (version_dir,) = tmp_path.iterdir()
    blocks = pq.read_table(version_dir / "blocks")
    # Deliberately corrupt the store with blocks that reference a missing dictionary.
    index = blocks.column_names.index("dictionary_sha256")
    corrupted = blocks.set_column(
        index, "dictionary_sha256", pa.array(["0" * 64] * len(blocks))
    )
    pq.write_table(corrupted, version_dir / "blocks" / "foreign.parquet")
    with pytest.raises(PythonException, match="another dictionary"):
        read_token_store(spark, str(tmp_path)).collect()


def test_reads_latest_version_with_large_token_ids_or_no_rows(
    spark, tokenizer, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_token_store(spark, str(tmp_path))
    write_token_store(
        documents(spark, [(1, None)]), str(tmp_path), tokenizer, end_id=70_000
    )
    assert read_token_store(spark, str(tmp_path)).collect() == [(1, 0, 1, [70_000])]
    write_token_store(documents(spark, []), str(tmp_path), tokenizer, END_TOKEN_ID)
    assert read_token_store(spark, str(tmp_path)).count() == 0


@hypothesis.settings(deadline=None, max_examples=200)
@hypothesis.given(EDGE_CASE_BATCHES)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(library(), texts))


def test_other_tokenizer_types_encode_whole_texts():
    name = "word_bpe_49k.json"
    texts = EDGE_CASE_TEXTS[1:-2]
    encoded = JsonTokenizer.from_file(queries.get_tokenizer_path(name)).encode(
        pa.array(texts)
    )
    assert encoded.to_pylist() == list(map(library(name), texts))


def test_round_trip_checksums_match_reference_tokenizer(spark):
    encode, expected, offset = library(), [], 0
    for doc in sorted(load_sample_documents(), key=lambda doc: doc["doc_id"]):
        token_ids = np.array([*encode(doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert (
        sorted(queries.token_store_round_trip(spark, data_dir("sf0.001")).collect())
        == expected
    )


def test_dictionary_trains_on_long_texts_and_logs_insufficient_samples(
    spark, tokenizer, tmp_path, caplog
):
    def write_and_get_dict_id(name, rows):
        write_token_store(
            documents(spark, rows), f"{tmp_path}/{name}", tokenizer, END_TOKEN_ID
        )
        (content,) = pq.read_table(next(tmp_path.glob(f"{name}/*/dictionary")))[
            "content"
        ]
        return zstandard.ZstdCompressionDict(content.as_py()).dict_id()

    assert (
        write_and_get_dict_id("long", [(n, generate_text(n, 3000)) for n in range(60)])
        and not caplog.text
    )
    huge_text = "over and over " * 300_000
    assert (
        not write_and_get_dict_id("one", [(1, huge_text)])
        and "untrained dictionary" in caplog.text
    )
    assert (
        read_token_store(spark, f"{tmp_path}/one").select("n_tokens").first()[0]
        == 900_000 + 2
    )
