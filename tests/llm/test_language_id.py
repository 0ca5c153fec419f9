import random
import re
import tracemalloc
import zlib
from collections import Counter
from hashlib import shake_128
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from formcast.llm import language_id, queries
from formcast.llm.language_id import (
    HypervectorSpace,
    count_ngrams,
    identify_languages,
    filter_known_languages,
    train_language_model,
)
from tests.llm.corpora import documents, make_edge_case_documents, load_sample_documents
from tests.support import data_dir, make_df

TRAINING_SCHEMA = "lang string, text string"
# Synthetic sentences.
TRAINING_SAMPLES = [
    (
        "en",
        "The weather was fine and the children were playing with their friends in the garden.",
    ),
    (
        "de",
        "Das Wetter war schön und die Kinder spielten mit ihren Freunden im großen Garten.",
    ),
    ("ru", "Погода была хорошая, и дети играли со своими друзьями в большом саду."),
    ("ja", "天気が良かったので、子供たちは庭で友達と遊んでいました。"),
    ("digits", "123 456"),
    ("en", None),
    (None, "An unlabelled text teaches nothing."),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_SAMPLES, TRAINING_SCHEMA))


def reference_profile(text):
    ngrams, counts, _ = count_ngrams(pa.array([text]))
    (vector,) = HypervectorSpace().bundle(ngrams, counts)
    return vector / np.linalg.norm(vector)


def test_cosine_similarity_approximates_exact_trigram_similarity():
    def exact_profile(text):
        padded = f" {text} "
        counts = Counter(padded[start : start + 3] for start in range(len(padded) - 2))
        return {
            ngram: (count / counts.total()) ** 0.5 for ngram, count in counts.items()
        }

    pairs = [
        ("the cat sat on the mat", "the rat sat on a hat"),
        ("abc", "cba"),
        ("aab aab", "aab"),
    ]
    for left, right in pairs:
        expected = sum(
            weight * exact_profile(right).get(ngram, 0)
            for ngram, weight in exact_profile(left).items()
        )
        assert reference_profile(left) @ reference_profile(right) == pytest.approx(
            expected, abs=4 * HypervectorSpace().noise
        )
    assert reference_profile("The, 12 CAT!") @ reference_profile(
        "the cat"
    ) == pytest.approx(1)


def test_predicts_unseen_sentences_regardless_of_batching(model):
    texts = [
        "they were with the others",
        "die Freunde spielen",
        "ДЕТИ В САДУ",
        "友達と遊んで",
    ]
    batch_predictions = model.predict(pa.array(texts)).to_pylist()
    assert model.languages == ("de", "en", "ja", "ru")
    assert [prediction["lang_pred"] for prediction in batch_predictions] == [
        "en",
        "de",
        "ru",
        "ja",
    ]
    assert batch_predictions == [
        model.predict(pa.array([text]))[0].as_py() for text in texts
    ]


def test_model_is_independent_of_partitioning_and_breaks_ties_alphabetically(
    spark, model
):
    retrained_model = train_language_model(
        make_df(spark, TRAINING_SCHEMA, TRAINING_SAMPLES[::-1]).coalesce(1)
    )
    assert np.array_equal(retrained_model.prototypes, model.prototypes)
    tied_model = train_language_model(
        make_df(spark, TRAINING_SCHEMA, [("b", "same"), ("a", "same")])
    )
    assert tied_model.predict(pa.array(["same"]))[0]["lang_pred"].as_py() == "a"


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = documents(
        spark, [*make_edge_case_documents(), (1, "12 + 3 = 🙂 \u0301"), (2, "a")]
    )
    predictions_df = identify_languages(docs.withColumn("score", lit("old")), model)
    rows = predictions_df.collect()
    assert (
        predictions_df.columns == [*docs.columns, "lang_pred", "score"]
        and len(rows) == docs.count()
    )
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_filter_drops_unknown_languages_and_texts_without_letters(spark, model):
    rows = [
        (1, "the garden"),
        (1, "the garden"),
        (2, "ο καιρός ήταν καλός"),
        (3, "42"),
        (4, None),
    ]
    docs = documents(spark, rows)
    filtered_df = filter_known_languages(docs, model, min_score=0.1)
    assert filtered_df.columns == docs.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1, 1]


def test_empty_training_set_predicts_undetermined(spark, model):
    empty_model = train_language_model(documents(spark, [], TRAINING_SCHEMA))
    assert empty_model.predict(pa.array(["words"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]
    assert identify_languages(documents(spark, []), model).count() == 0


def test_held_out_accuracy_exceeds_threshold(spark):
    labels = {doc["doc_id"]: doc["lang"] for doc in load_sample_documents("sf0.01")}
    report = queries.predicted_languages(spark, data_dir("sf0.01")).collect()
    assert len(report) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in report
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in report if row.held_out])
        > 0.97
    )


def test_scores_match_reference_binding_and_bundling(model):
    def letter_vector(letter):
        seed = shake_128(f"42 {ord(letter)}".encode()).digest(256)
        return 1 - 2 * np.unpackbits(np.frombuffer(seed, np.uint8)).astype(int)

    def encode_text(text):
        letters = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        total = 0
        for ngram, count in Counter(zip(letters, letters[1:], letters[2:])).items():
            rotated = [
                np.roll(letter_vector(letter), 8 * position)
                for position, letter in enumerate(ngram)
            ]
            total += round(4 * count**0.5) * np.prod(rotated, axis=0)
        return total / np.linalg.norm(total)

    for text in ["the children, the garden!", "Kinder 12 im Garten", "погода в саду"]:
        score, lang = max(
            (encode_text(text) @ encode_text(sample), lang)
            for lang, sample in TRAINING_SAMPLES[:4]
        )
        prediction = model.predict(pa.array([text]))[0].as_py()
        assert prediction == {"lang_pred": lang, "score": pytest.approx(score)}


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    def relabel_held_out(doc):
        return (
            doc | {"lang": "xx"} if zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 0 else doc
        )

    docs = pa.Table.from_pylist(list(map(relabel_held_out, load_sample_documents())))
    pq.write_table(docs, tmp_path / "documents.parquet")
    input_dirs = data_dir("sf0.001"), str(tmp_path)
    original_df, relabelled_df = (
        queries.predicted_languages(spark, input_dir) for input_dir in input_dirs
    )
    assert sorted(original_df.collect()) == sorted(relabelled_df.collect())


def test_default_filter_drops_gibberish_and_unknown_scripts_but_keeps_prose(spark):
    rng = random.Random(0)
    scripts = [
        ascii_lowercase,
        *(list(map(chr, range(x, x + 24))) for x in (0x3B1, 0x430, 0x4E00)),
    ]
    gibberish = [
        (
            None,
            " ".join(
                "".join(rng.choices(letters, k=rng.randint(2, 9)))
                for _ in range(word_count)
            ),
        )
        for letters in scripts
        for word_count in [10, 30, 100, 500, 5000] * 10
    ]
    prose = [(doc["lang"], doc["text"]) for doc in load_sample_documents("sf0.01")]
    docs = make_df(spark, TRAINING_SCHEMA, prose + gibberish)
    retained_rows = (
        filter_known_languages(docs, train_language_model(docs))
        .select("lang")
        .collect()
    )
    assert (None,) not in retained_rows and len(retained_rows) >= 0.998 * len(prose)


def test_chunking_preserves_ngrams_and_bounds_memory_for_long_text(model, monkeypatch):
    large_batch = pa.array(["short", TRAINING_SAMPLES[0][1] * 100_000])
    model.predict(large_batch[:1])
    tracemalloc.start()
    assert model.predict(large_batch)[1]["lang_pred"].as_py() == "en"
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 6 * large_batch.nbytes

    def get_ngram_counts():
        ngrams, counts, _ = count_ngrams(
            pa.array(["A cat,    sat.. 1234567890 on İt abcdefgh ?"])
        )
        return dict(zip(ngrams, counts[0]))

    unchunked_counts = get_ngram_counts()
    for chunk_size in (1, 2, 3, 7):
        monkeypatch.setattr(language_id, "_BYTES_AT_ONCE", chunk_size)
        assert get_ngram_counts() == unchunked_counts


def test_max_languages_is_enforced_and_configurable(spark):
    training_df = make_df(
        spark, TRAINING_SCHEMA, [(f"l{i}", "word") for i in range(1001)]
    )
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(training_df, HypervectorSpace(8))
    assert (
        len(
            train_language_model(
                training_df, HypervectorSpace(8), max_languages=1001
            ).languages
        )
        == 1001
    )
