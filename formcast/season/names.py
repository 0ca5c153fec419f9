"""Match driver names in manually maintained results to the roster.

A roster name resolves to itself, even if it is also listed as an alias. Any other name is
resolved with a single lookup in the alias table, if it has an entry there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from formcast.operators.joins import lookup_join
from formcast.season.context import DRIVER_KEYS, Season
from formcast.sources.scratch import materialize, release


def with_roster_flag(
    df: DataFrame, roster: DataFrame, name_col: str = "driver_name"
) -> DataFrame:
    """Add ``on_roster``: whether ``name_col`` exactly matches a name on the league's roster."""
    roster_names = roster.select(
        "league_id", col("driver_name").alias(name_col), lit(True).alias("on_roster")
    ).distinct()
    flagged = lookup_join(df, roster_names, ["league_id", name_col])
    return flagged.withColumn("on_roster", col("on_roster").isNotNull())


def with_canonical_name(df: DataFrame, season: Season) -> DataFrame:
    """Add ``canonical_name`` and ``matched_by`` (``roster``, ``alias`` or ``none``)."""
    roster_names = season.roster.select(*DRIVER_KEYS, lit(True).alias("listed"))
    alias_names = season.aliases.select(
        "league_id",
        col("alias_name").alias("driver_name"),
        col("driver_name").alias("target"),
    )
    name_lookup = (
        roster_names.unionByName(alias_names, allowMissingColumns=True)
        .groupBy(*DRIVER_KEYS)
        .agg(F.max("listed").alias("listed"), F.min("target").alias("target"))
    )
    is_alias = isnull("listed") & col("target").isNotNull()
    match_cols = {
        "canonical_name": when(is_alias, col("target")).otherwise(col("driver_name")),
        "matched_by": when(col("listed"), "roster")
        .when(is_alias, "alias")
        .otherwise("none"),
    }
    return (
        lookup_join(df, name_lookup, DRIVER_KEYS)
        .withColumns(match_cols)
        .drop("listed", "target")
    )


def canonicalize_names(df: DataFrame, season: Season) -> DataFrame:
    """Replace each ``driver_name`` with its canonical name."""
    renamed = with_canonical_name(df, season).withColumn(
        "driver_name", col("canonical_name")
    )
    return renamed.drop("canonical_name", "matched_by")


def restrict_to_roster(df: DataFrame, season: Season) -> DataFrame:
    """Keep the rows whose ``driver_name`` is on their league's roster."""
    return lookup_join(
        df, season.roster.select(*DRIVER_KEYS).distinct(), DRIVER_KEYS, "semi"
    )


def match_driver_names(season: Season) -> DataFrame:
    """Return each distinct name in the results with its canonical name and roster match status."""
    name_counts = (
        season.results.dropna(subset=["driver_name"])
        .groupBy(*DRIVER_KEYS)
        .agg(count("*").alias("result_rows"))
    )
    matched = with_roster_flag(
        with_canonical_name(name_counts, season), season.roster, "canonical_name"
    )
    return matched.select(
        *DRIVER_KEYS, "canonical_name", "matched_by", "on_roster", "result_rows"
    )


def resolve_alias_chains(season: Season) -> DataFrame:
    """Resolve every alias transitively, with an outcome of ``roster``, ``dead_end`` or ``loop``.

    Uses pointer jumping: in each iteration an alias advances to its target's current target, so the
    number of joins is logarithmic in chain length. A terminating chain has suffixes of every shorter
    length, so once an iteration resolves no alias, all unresolved aliases lead into cycles.
    """
    paths = materialize(_resolve_first_hop(season))
    is_unresolved = isnull("outcome")
    unresolved_count = paths.filter(is_unresolved).count()
    previous_count = None
    while unresolved_count and unresolved_count != previous_count:
        successors = paths.select(
            "league_id",
            col("alias_name").alias("final_name"),
            struct("outcome", "final_name", "hops").alias("onward"),
        )
        extended = paths.filter(is_unresolved).join(
            successors, ["league_id", "final_name"]
        )
        extended = extended.select(
            "league_id",
            "alias_name",
            "onward.outcome",
            "onward.final_name",
            (col("hops") + col("onward.hops")).alias("hops"),
        )
        previous_paths = paths
        paths = materialize(paths.filter(~is_unresolved).unionByName(extended))
        release(previous_paths)
        unresolved_count, previous_count = (
            paths.filter(is_unresolved).count(),
            unresolved_count,
        )
    return paths.select(
        "league_id",
        "alias_name",
        coalesce("outcome", lit("loop")).alias("outcome"),
        when(~is_unresolved, col("final_name")).alias("final_name"),
        when(~is_unresolved, col("hops")).cast("int").alias("hops"),
    )


def _resolve_first_hop(season: Season) -> DataFrame:
    """Resolve each alias by at most one hop. ``outcome`` is null if the target is another alias."""
    distinct_aliases = season.aliases.select(
        "league_id", "alias_name", col("alias_name").alias("driver_name")
    ).distinct()
    matched_by = col("matched_by")
    first_hop = with_canonical_name(distinct_aliases, season).select(
        "league_id",
        "alias_name",
        col("canonical_name").alias("driver_name"),
        (matched_by == "alias").cast("bigint").alias("hops"),
    )
    outcome = when(matched_by == "roster", "roster").when(
        matched_by == "none", "dead_end"
    )
    return with_canonical_name(first_hop, season).select(
        "league_id",
        "alias_name",
        outcome.alias("outcome"),
        col("driver_name").alias("final_name"),
        "hops",
    )
