"""Compare term distributions across the sources of each language.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. Each language's
vocabulary contains the terms that meet a minimum document frequency. Shares (relative frequencies)
are smoothed and stored as integer parts per billion, so all results are exact.

Terms are shuffled as fixed-width digests. Only one aggregation reads their text: it keeps the
minimum and maximum term per digest, which differ exactly when there is a hash collision. Colliding
digests are split into numbered variants, and text is joined back only for the reported terms.
Each batch is pre-aggregated before the shuffle, so a hot term or source costs one row per batch.

A null text, language or source is treated as empty, and malformed UTF-8 as U+FFFD. Duplicate rows
count as separate documents, other columns are ignored, and empty input produces empty reports.
Ties are broken by name in byte order. Each text is processed whole, so memory use is proportional
to its size.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from formcast.llm.batches import (
    Batches,
    as_lists,
    split_batches,
    map_batches,
    map_groups,
    offsets_to_segment_ids,
    run_offsets,
)
from formcast.llm.byte_runs import tokenize_lowercase
from formcast.llm.packing import factorize_entries
from formcast.operators.joins import lookup_join
from formcast.operators.ranking import leaderboard
from formcast.sources.scratch import (
    materialize,
    materialize_large_rows,
    release,
    short_lived_shuffles,
)

MIN_DOCUMENTS = 30
PSEUDO_COUNT = 5
TOP_TERMS = 50
BILLION = 1_000_000_000
# Approximate tile dimensions in sources and terms. Each task compares two tiles.
TILE_SOURCES = 32
TILE_TERMS = 8192

_SEPARATORS = bytes(byte for byte in range(128) if chr(byte) not in ascii_letters)
_TEXT_BYTES_PER_BATCH = 12 << 20
_GROUP_KEYS = ["lang", "source"]
_DIGEST_KEYS = ["lang", "digest"]
_TERM_KEYS = [*_DIGEST_KEYS, "variant"]
_TERM_COUNTS_SCHEMA = (
    "lang string, term string, documents int, sources array<string>, counts array<int>"
)


@dataclass(frozen=True)
class SourceProfiles:
    """Materialized tables holding each vocabulary term's share in each source.

    ``groups`` has one row per ``lang`` and ``source``, with the vocabulary size (``terms``) and the
    smoothed share of a term unseen in that source (``floor``). ``shares`` has the ``share`` and
    ``lang_share`` of the terms that do occur, and ``spellings`` has the text of each ``term``.
    """

    groups: DataFrame
    shares: DataFrame
    spellings: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        min_documents: int = MIN_DOCUMENTS,
        pseudo_count: int = PSEUDO_COUNT,
        digest_bits: int = 64,
    ) -> SourceProfiles:
        """Profile all documents. Fewer ``digest_bits`` cause more collisions but the same results.

        A share is ``1 + floor(BILLION * (count + pseudo_count) / (total + pseudo_count * terms))``.
        """
        fields = (
            coalesce(col(name).cast("string"), lit(""))
            for name in (*_GROUP_KEYS, "text")
        )
        normalized = docs.select(*map(make_valid_utf8, fields)).toDF(
            *_GROUP_KEYS, "text"
        )
        with short_lived_shuffles(docs.sparkSession):
            batch_counts = materialize_large_rows(
                map_batches(normalized, _tally, _TERM_COUNTS_SCHEMA)
            )
            digest = shiftright(xxhash64("term"), 64 - digest_bits)
            counts, vocabulary = _count_frequent_terms(
                batch_counts.withColumn("digest", digest), min_documents
            )
            release(batch_counts)

        def smoothed_share(count_col: str, total_col: str) -> Column:
            numerator = (
                f"{BILLION} * cast({count_col} + {pseudo_count:d} as decimal(20))"
            )
            return expr(
                f"1 + {numerator} div greatest({total_col} + {pseudo_count:d} * terms, 1)"
            )

        lang_counts = materialize(
            counts.groupBy(*_TERM_KEYS).agg(F.sum("count").alias("lang_count"))
        )
        lang_totals = lang_counts.groupBy("lang").agg(
            count("*").alias("terms"), F.sum("lang_count").alias("lang_total")
        )
        source_totals = counts.groupBy(*_GROUP_KEYS).agg(F.sum("count").alias("total"))
        all_sources = (
            normalized.select(*_GROUP_KEYS)
            .distinct()
            .join(source_totals, _GROUP_KEYS, "left")
        )
        groups = materialize(
            lookup_join(all_sources, lang_totals, ["lang"])
            .fillna(0)
            .withColumn("floor", smoothed_share("0", "total"))
        )
        shares = lookup_join(
            lookup_join(counts, lang_counts, _TERM_KEYS), groups, _GROUP_KEYS
        ).select(
            "source",
            *_TERM_KEYS,
            smoothed_share("count", "total").alias("share"),
            smoothed_share("lang_count", "lang_total").alias("lang_share"),
        )
        profiles = cls(
            groups.select(*_GROUP_KEYS, "terms", "floor"),
            materialize(shares),
            vocabulary,
        )
        release(counts, lang_counts)
        return profiles

    def typical_terms(self, top_k: int = TOP_TERMS) -> DataFrame:
        """Return each source's ``top_k`` terms whose share most exceeds the language-wide share.

        The columns are ``lang``, ``source``, ``term``, ``excess`` and ``rank``. Text is joined only
        for terms at or above the source's top-k cutoff, and is then used to break ties.
        """
        excess = (col("share") - col("lang_share")).alias("excess")
        overrepresented = self.shares.select("source", *_TERM_KEYS, excess).filter(
            col("excess") > 0
        )
        top_terms = leaderboard(
            overrepresented, _GROUP_KEYS, [desc("excess")], top_k, "rank"
        )
        cutoffs = top_terms.groupBy(*_GROUP_KEYS).agg(F.min("excess").alias("bar"))
        candidates = lookup_join(overrepresented, cutoffs, _GROUP_KEYS).filter(
            col("excess") >= col("bar")
        )
        with_text = lookup_join(candidates, self.spellings, _TERM_KEYS, "inner")
        ranked = leaderboard(
            with_text, _GROUP_KEYS, [desc("excess"), "term"], top_k, "rank"
        )
        return ranked.select(*_GROUP_KEYS, "term", "excess", "rank")

    def distances(
        self, tile_sources: int = TILE_SOURCES, tile_terms: int = TILE_TERMS
    ) -> DataFrame:
        """For each source, rank the ``other`` sources of its language by descending ``distance``.

        This is the L1 distance between their shares over the whole vocabulary. The source-by-term
        matrix is partitioned along both axes, and each task compares two tiles.
        """
        grid = self.groups.groupBy("lang").agg(
            ceil(count("*") / tile_sources).alias("bands"),
            greatest(ceil(F.max("terms") / tile_terms), lit(1)).alias("strips"),
        )

        def explode_range(count_col: str) -> Column:
            return explode(sequence(lit(0), col(count_col) - 1))

        observed = lookup_join(self.shares.drop("lang_share"), grid, ["lang"])
        floors = lookup_join(
            self.groups.select(*_GROUP_KEYS, col("floor").alias("share")),
            grid,
            ["lang"],
        )
        cells = observed.withColumn("strip", pmod("digest", "strips")).unionByName(
            floors.withColumn("strip", explode_range("strips")),
            allowMissingColumns=True,
        )
        band_pair = (least("band", "facing"), greatest("band", "facing"))
        task_cells = (
            cells.withColumn("band", pmod(xxhash64("source"), "bands"))
            .withColumn("facing", explode_range("bands"))
            .withColumn("task", struct("lang", "strip", *band_pair))
            .select("task", "band", "source", "digest", "variant", "share")
        )
        schema = "lang string, source string, other string, gap long, beyond long"
        pairs = (
            map_groups(task_cells, "task", _compare_tiles, schema)
            .groupBy(*_GROUP_KEYS, "other")
            .agg(F.max("gap").alias("gap"), F.sum("beyond").alias("beyond"))
        )
        distance = (col("terms") * col("gap") + col("beyond")).alias("distance")
        rank_window = Window.partitionBy(*_GROUP_KEYS).orderBy(
            desc("distance"), "other"
        )
        pair_distances = lookup_join(pairs, self.groups, _GROUP_KEYS).select(
            *_GROUP_KEYS, "other", distance
        )
        return pair_distances.withColumn("rank", row_number().over(rank_window))


def _count_frequent_terms(
    batch_counts: DataFrame, min_documents: int
) -> tuple[DataFrame, DataFrame]:
    """Return the materialized ``count`` per source, digest and variant, and the vocabulary."""
    doc_frequency = F.sum("documents").alias("documents")
    is_frequent = col("documents") >= min_documents
    # Collisions only inflate a digest's document count, so this filter never drops a frequent term.
    frequent = materialize(
        batch_counts.groupBy(*_DIGEST_KEYS)
        .agg(
            doc_frequency, F.min("term").alias("term"), F.max("term").alias("greatest")
        )
        .filter(is_frequent)
        .select(
            *_DIGEST_KEYS, "term", (col("term") != col("greatest")).alias("collides")
        )
    )
    vocabulary = (
        frequent.filter(~col("collides")).drop("collides").withColumn("variant", lit(0))
    )
    matched = lookup_join(
        batch_counts.drop("term"), vocabulary.drop("term"), _DIGEST_KEYS, "inner"
    )
    collisions = frequent.filter("collides").select(*_DIGEST_KEYS)
    if not collisions.isEmpty():
        colliding_counts = lookup_join(batch_counts, collisions, _DIGEST_KEYS, "semi")
        variant = row_number().over(Window.partitionBy(*_DIGEST_KEYS).orderBy("term"))
        colliding_terms = (
            colliding_counts.groupBy(*_DIGEST_KEYS, "term")
            .agg(doc_frequency)
            .filter(is_frequent)
        )
        variants = materialize(
            colliding_terms.select(*_DIGEST_KEYS, "term", variant.alias("variant"))
        )
        resolved = lookup_join(
            colliding_counts, variants, [*_DIGEST_KEYS, "term"], "inner"
        ).drop("term")
        matched = matched.unionByName(resolved)
        vocabulary = vocabulary.unionByName(variants)
    source_counts = inline(arrays_zip("sources", "counts")).alias("source", "count")
    counts = (
        matched.select(*_TERM_KEYS, source_counts)
        .groupBy(*_TERM_KEYS, "source")
        .agg(F.sum("count").alias("count"))
    )
    return materialize(counts), vocabulary


def _tally(batches: Batches) -> Batches:
    """Yield the document frequency and per-source counts for each batch, language and term."""
    for batch in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
        batch = batch.sort_by([(name, "ascending") for name in _GROUP_KEYS])
        lang_ids, source_ids = (
            batch[name].dictionary_encode().indices.to_numpy() for name in _GROUP_KEYS
        )
        tokens, offsets = tokenize_lowercase(batch["text"], _SEPARATORS)
        occurrences = np.sort(
            tokens.indices.to_numpy().astype(np.int64) << 32
            | offsets_to_segment_ids(offsets)
        )
        term_ids = (occurrences >> 32).astype(np.int32)
        row_ids = occurrences.astype(np.int32)
        lang_offsets = run_offsets(term_ids, lang_ids[row_ids])
        source_offsets = run_offsets(term_ids, lang_ids[row_ids], source_ids[row_ids])
        list_offsets = np.searchsorted(source_offsets, lang_offsets)
        yield pa.record_batch(
            {
                "lang": batch["lang"].take(row_ids[lang_offsets[:-1]]),
                "term": tokens.dictionary.take(term_ids[lang_offsets[:-1]]).view(
                    pa.string()
                ),
                "documents": np.diff(
                    np.searchsorted(run_offsets(occurrences), lang_offsets)
                ).astype(np.int32),
                "sources": as_lists(
                    batch["source"].take(row_ids[source_offsets[:-1]]), list_offsets
                ),
                "counts": as_lists(
                    np.diff(source_offsets).astype(np.int32), list_offsets
                ),
            }
        )


def _compare_tiles(cells: pa.Table) -> pa.Table:
    """Compute the partial L1 distance for each pair of sources in two tiles.

    ``gap`` is the absolute difference between their floors, and ``beyond`` is the distance over
    these terms minus one gap per term. A term unseen in both sources differs by exactly the gap,
    so it needs no row.
    """
    encoded_sources = cells["source"].combine_chunks().dictionary_encode()
    source_ids = encoded_sources.indices.to_numpy()
    shares = cells["share"].to_numpy()
    is_observed = cells["digest"].is_valid().to_numpy()
    floors, bands = np.empty((2, len(encoded_sources.dictionary)), np.int64)
    floors[source_ids[~is_observed]], bands[source_ids] = (
        shares[~is_observed],
        cells["band"],
    )

    observed = cells.filter(is_observed)
    digest_ids = factorize_entries([observed["digest"].to_numpy()])[1]
    unique_terms, term_ids = factorize_entries(
        [digest_ids, observed["variant"].to_numpy()]
    )
    share_matrix = np.repeat(floors[:, None], len(unique_terms), axis=1)
    share_matrix[source_ids[is_observed], term_ids] = shares[is_observed]
    l1_distances = np.stack(
        [np.abs(share_matrix - row).sum(axis=1) for row in share_matrix]
    )

    lang, _, lower_band, upper_band = cells["task"][0].as_py().values()
    pair_mask = bands[:, None] + bands == lower_band + upper_band
    np.fill_diagonal(pair_mask, False)
    left, right = np.nonzero(pair_mask)
    gaps = np.abs(floors[left] - floors[right])
    return pa.table(
        {
            "lang": pa.repeat(lang, len(left)),
            "source": encoded_sources.dictionary.take(left),
            "other": encoded_sources.dictionary.take(right),
            "gap": gaps,
            "beyond": l1_distances[left, right] - len(unique_terms) * gaps,
        }
    )
