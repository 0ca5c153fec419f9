"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar hypervector. An n-gram *binds* its letters by rotating each
vector by its position and multiplying them element-wise. A text profile *bundles* its n-grams by
summing their vectors, and a language prototype does the same over all its labelled texts. A text
is assigned the language whose prototype has the highest cosine similarity to its profile.

Letters are lowercased, and each run of other characters collapses to one word boundary. N-grams
are weighted by the square root of their count so that repeated lines do not dominate.

Very long texts are processed in slices, so memory use stays close to the text size. Duplicate
rows are classified individually. Empty input trains an empty model and yields no predictions.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache, lru_cache
from hashlib import shake_128

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    greatest,
    lit,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
)

from formcast.llm.batches import (
    Batches,
    split_batches,
    map_batches,
    sizes_to_offsets,
    offsets_to_segment_ids,
    iter_run_spans,
)
from formcast.llm.corpus import text_or_empty
from formcast.session import add_package_to_worker_path

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# Minimum fraction of a language's expected score that a text needs to match that language.
LEAST_SHARE = 0.5

_BOUNDARY = ord(" ")
_SYMBOL_BITS = 21
_NGRAM = 3
_TEXTS_AT_ONCE = 64
_BYTES_AT_ONCE = 1 << 18
_NGRAMS_AT_ONCE = 512
# Number of power-of-two histogram buckets for n-gram counts.
_BANDS = 64


@dataclass(frozen=True)
class HypervectorSpace:
    """Random bipolar letter vectors derived from ``seed``. ``dimensions`` must be a multiple of 8."""

    dimensions: int = 2048
    seed: int = 42

    @property
    def noise(self) -> float:
        """The standard deviation of the cosine similarity between two unrelated profiles."""
        return self.dimensions**-0.5

    def bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the vectors of packed n-grams. A set bit encodes -1, so multiplication is XOR."""
        ngram_vectors = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for position in range(_NGRAM):
            codes, letters = pd.factorize(
                ngrams >> position * _SYMBOL_BITS & 2**_SYMBOL_BITS - 1
            )
            packed = b"".join(
                _letter_vector(self, letter) for letter in letters.tolist()
            )
            letter_vectors = np.frombuffer(packed, np.uint8).reshape(
                -1, ngram_vectors.shape[1]
            )
            ngram_vectors ^= np.roll(letter_vectors, position, axis=1)[codes]
        return ngram_vectors

    def bundle(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one profile per row of ``counts``, whose columns correspond to ``ngrams``.

        Weights are rounded to integers so the result does not depend on summation order.
        """
        weights = np.rint(4 * np.sqrt(counts, dtype=np.float32))
        totals = weights.sum(axis=1, keepdims=True, dtype=np.float64)
        exact_dtype = np.float32 if totals.max(initial=0) < 2**24 else np.float64
        negative_weights = np.zeros((len(counts), self.dimensions), exact_dtype)
        ngram_vectors = self.bind(ngrams)
        for start in range(0, len(ngrams), _NGRAMS_AT_ONCE):
            span = slice(start, start + _NGRAMS_AT_ONCE)
            negative_weights += weights[:, span] @ np.unpackbits(
                ngram_vectors[span], axis=1
            ).astype(exact_dtype)
        return totals - 2 * negative_weights


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """The trained ``languages`` in ascending order, with one row of ``prototypes`` for each.

    ``usual_scores`` holds each language's expected score at 1, 2, 4, ... distinct n-grams.
    """

    space: HypervectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray
    usual_scores: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text."""
        return pa.StructArray.from_arrays(
            self.assess(texts).flatten()[:2], ["lang_pred", "score"]
        )

    def assess(self, texts: pa.Array) -> pa.StructArray:
        """Like ``predict``, plus ``usual_score``: the expected score for that language and length."""
        labels = np.array([*self.languages, UNDETERMINED], object)
        scores_by_length = np.vstack([self.usual_scores, np.zeros(_BANDS)])
        predictions, scores, expected_scores = [], [], []
        for batch in _split_into_small_batches(pa.record_batch({"text": texts})):
            ngrams, counts, has_letter = count_ngrams(batch["text"])
            cosines = self._cosines(self.space.bundle(ngrams, counts))
            best_idx = np.where(
                has_letter, cosines.argmax(axis=1) if self.languages else -1, -1
            )
            predictions += labels[best_idx].tolist()
            scores += (cosines.max(axis=1, initial=0).clip(max=1) * has_letter).tolist()
            fraction, bucket = np.modf(
                np.log2(np.count_nonzero(counts, axis=1).clip(1))
            )
            lower, upper = (
                scores_by_length[best_idx, bucket.astype(int) + step] for step in (0, 1)
            )
            expected_scores += (lower + fraction * (upper - lower)).tolist()
        columns = [
            pa.array(predictions, pa.string()),
            *np.array([scores, expected_scores], float),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "usual_score"]
        )

    def _cosines(self, profiles: np.ndarray) -> np.ndarray:
        norm_products = np.outer(
            *(np.linalg.norm(rows, axis=1) for rows in (profiles, self.prototypes))
        )
        return profiles @ self.prototypes.T / np.maximum(norm_products, 1)


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a small batch's distinct n-grams, their counts per text, and a has-letter mask."""
    padded_texts = [f" {text} " for text in texts.to_pylist()]
    is_long = len(padded_texts) == 1 and len(padded_texts[0]) > _BYTES_AT_ONCE
    return (
        _count_in_slices(padded_texts[0])
        if is_long
        else _count_padded_ngrams(padded_texts)
    )


def _count_in_slices(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams in overlapping slices so that none are lost at slice boundaries."""
    totals = pd.Series(dtype=np.int64)
    has_letter = False
    overlap = ""
    for start in range(0, len(text), _BYTES_AT_ONCE):
        text_slice = overlap + text[start : start + _BYTES_AT_ONCE]
        ngrams, counts, slice_has_letter = _count_padded_ngrams([text_slice])
        totals = totals.add(pd.Series(counts[0], ngrams), fill_value=0)
        has_letter |= slice_has_letter
        symbols = _build_alphabet_tables()[0].take(
            np.frombuffer(text_slice.encode("utf-32-le"), np.uint32)
        )
        is_repeated_boundary = (symbols == _BOUNDARY) & (
            np.append(0, symbols[:-1]) == _BOUNDARY
        )
        overlap = "".join(map(chr, symbols[~is_repeated_boundary][1 - _NGRAM :]))
    return totals.index.to_numpy(np.int64), totals.to_numpy(np.int64)[None], has_letter


def _count_padded_ngrams(
    padded_texts: list[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    offsets = sizes_to_offsets(np.fromiter(map(len, padded_texts), int))
    code_points = np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    symbol_table, is_letter = _build_alphabet_tables()
    symbols = symbol_table.take(code_points)

    keep_mask = symbols != _BOUNDARY
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    text_ids = offsets_to_segment_ids(
        sizes_to_offsets(np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64))
    )
    symbols = symbols[keep_mask].astype(np.int64)

    num_windows = max(len(symbols) - _NGRAM + 1, 0)
    packed = sum(
        symbols[pos : pos + num_windows] << pos * _SYMBOL_BITS for pos in range(_NGRAM)
    )
    is_within_text = text_ids[:num_windows] == text_ids[_NGRAM - 1 :]
    codes, ngrams = pd.factorize(packed[is_within_text], size_hint=1 << 13)
    flat_indices = text_ids[:num_windows][is_within_text] * len(ngrams) + codes
    counts = np.bincount(flat_indices, minlength=len(padded_texts) * len(ngrams))
    has_letter = np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1])
    return ngrams, counts.reshape(len(padded_texts), len(ngrams)), has_letter


def train_language_model(
    docs: DataFrame,
    space: HypervectorSpace = HypervectorSpace(),
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train one prototype per ``lang`` from the ``text`` of all labelled rows.

    Duplicate rows are each counted. Languages whose texts contain no letters are skipped. Raises
    ``ValueError`` above ``max_languages``, which bounds the size of the model sent to every task.
    """

    def build_partial_sums(batches: Batches) -> Batches:
        for batch in batches:
            ngrams = batch["ngram"].to_numpy()
            counts = batch["count"].to_numpy()
            for start, end in iter_run_spans(
                batch["lang"].dictionary_encode().indices.to_numpy()
            ):
                lang_counts = counts[start:end]
                buckets = np.log2(lang_counts).astype(int)
                histograms = (
                    np.bincount(buckets, weights, _BANDS)
                    for weights in (None, lang_counts)
                )
                partial_sum = np.concatenate(
                    [*space.bundle(ngrams[start:end], lang_counts[None]), *histograms]
                )
                yield pa.record_batch(
                    {"lang": batch["lang"].slice(start, 1), "part": [partial_sum]}
                )

    labelled_df = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string").alias("lang"),
        make_valid_utf8(text_or_empty()).alias("text"),
    )
    counts_df = (
        map_batches(
            labelled_df, _count_by_language, "lang string, ngram long, count long"
        )
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
        .sortWithinPartitions("lang")
    )
    language_rows = sorted(
        map_batches(counts_df, build_partial_sums, "lang string, part array<double>")
        .select("lang", posexplode("part").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("dimension", "value")))["value"])
        .take(max_languages + 1)
    )
    if len(language_rows) > max_languages:
        raise ValueError(
            f"The lang column has over {max_languages} values; raise max_languages."
        )
    sums = np.array([vector for _, vector in language_rows]).reshape(
        -1, space.dimensions + 2 * _BANDS
    )
    prototypes, *histograms = np.split(
        sums, [space.dimensions, space.dimensions + _BANDS], axis=1
    )
    languages = tuple(language for language, _ in language_rows)
    return LanguageModel(
        space, languages, prototypes.copy(), _compute_expected_scores(*histograms)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score`` (cosine similarity, 0 to 1) using only the text.

    Ties go to the first language in sort order. Texts that are null or have no letters get ``und``
    with score 0, as does every text if the model has no languages.
    """
    predictions_df = _with_prediction(docs.drop("lang_pred", "score"), model)
    return predictions_df.select("document.*", "guess.lang_pred", "guess.score")


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float | None = None
) -> DataFrame:
    """Return the documents that match a trained language, with their columns unchanged.

    By default, a text must reach ``LEAST_SHARE`` of the expected score for its language and length,
    less a margin for vector noise. Random letters and unknown scripts score far below that, except
    in texts of one or two words. Texts classified as ``und`` are always dropped.
    """
    calibrated_threshold = (
        LEAST_SHARE * col("guess.usual_score") - 2 * model.space.noise
    )
    threshold = (
        greatest(calibrated_threshold, lit(model.space.noise))
        if min_score is None
        else min_score
    )
    is_known = (col("guess.lang_pred") != UNDETERMINED) & (
        col("guess.score") >= threshold
    )
    return _with_prediction(docs, model).filter(is_known).select("document.*")


def _with_prediction(docs: DataFrame, model: LanguageModel) -> DataFrame:
    add_package_to_worker_path(docs.sparkSession)

    @arrow_udf("lang_pred string, score double, usual_score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return model.assess(texts)

    # Mark the UDF nondeterministic so Spark does not copy it into a later filter and run it twice.
    prediction = predict_language.asNondeterministic()(make_valid_utf8(text_or_empty()))
    return docs.select(struct("*").alias("document"), prediction.alias("guess"))


def _compute_expected_scores(
    distinct_ngrams: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate each language's expected cosine by text length from its n-gram count histograms.

    If an n-gram's expected count is x, the square root of its count averages about x / sqrt(1 + x).
    """
    proportions = (counts / counts.sum(axis=1, keepdims=True))[:, None]
    expected_counts = (
        2.0 ** np.arange(_BANDS)[:, None]
        * proportions
        / distinct_ngrams.clip(1)[:, None]
    )
    return (proportions * np.sqrt(expected_counts / (1 + expected_counts))).sum(axis=2)


def _count_by_language(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text"):
        batch = batch.sort_by("lang")
        for start, end in iter_run_spans(
            batch["lang"].dictionary_encode().indices.to_numpy()
        ):
            partial_counts = []
            for sub_batch in _split_into_small_batches(batch.slice(start, end - start)):
                ngrams, counts, _ = count_ngrams(sub_batch["text"])
                partial_counts.append(pd.Series(counts.sum(axis=0), ngrams))
            totals = pd.concat(partial_counts).groupby(level=0, sort=False).sum()
            language = pa.repeat(batch["lang"][start], len(totals))
            yield pa.record_batch(
                {
                    "lang": language,
                    "ngram": totals.index.to_numpy(),
                    "count": totals.to_numpy(),
                }
            )


def _split_into_small_batches(batch: pa.RecordBatch) -> Batches:
    """Yield batches with few enough texts to keep their dense n-gram count matrix small."""
    for sub_batch in split_batches([batch], "text", _BYTES_AT_ONCE):
        last_is_long = sub_batch["text"][-1].as_buffer().size > _BYTES_AT_ONCE
        short_rows = sub_batch[: len(sub_batch) - last_is_long]
        for start in range(0, len(short_rows), _TEXTS_AT_ONCE):
            yield short_rows.slice(start, _TEXTS_AT_ONCE)
        if last_is_long:
            yield sub_batch[-1:]


@lru_cache(maxsize=1 << 16)
def _letter_vector(space: HypervectorSpace, letter: int) -> bytes:
    return shake_128(f"{space.seed} {letter}".encode()).digest(space.dimensions // 8)


@cache
def _build_alphabet_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of each code point's normalized symbol and whether it is a letter."""
    categories = np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(sys.maxunicode + 1)
        ]
    )
    word_chars = np.flatnonzero((categories == "L") | (categories == "M"))
    symbol_table = np.full(len(categories), _BOUNDARY, np.uint32)
    symbol_table[word_chars] = [
        ord(chr(code_point).lower()[0]) for code_point in word_chars.tolist()
    ]
    return symbol_table, categories == "L"
