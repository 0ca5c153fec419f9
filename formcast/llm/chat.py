"""Format conversations as training text with a loss mask, using only native Spark expressions.

The rows of each conversation are collected and sorted. Consecutive turns with the same role are
merged into one message, which the default template renders as::

    <s>user<text>first turn<more>second turn</s><s>assistant<text>the answer</s>

Control strings inside a text or role are escaped by inserting a backslash after their first
character, even if backslashes are already there. All other text is unchanged. This prevents
marker injection and lets ``parse_turns`` recover the input turns exactly.

A conversation too long for one row is split into *parts* that are formatted by separate tasks.
Concatenating them in order gives exactly the full text, even when a message spans several parts.
Turns are never split, so each turn must fit in a row.

A null text or role is treated as empty. A null ``turn`` sorts last, and ties are broken by role
and text. Duplicate rows count as separate turns. Rows with a null ``conv_id`` form one
conversation, other columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    greatest,
    inline,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from formcast.functions.arrays import let, cumulative_sum, runs
from formcast.llm.corpus import text_or_empty
from formcast.operators.joins import lookup_join
from formcast.operators.ordered import OrderedGroups
from formcast.sources.scratch import materialize

TURNS_PER_PART = 4096
BYTES_PER_PART = 1 << 20

_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
_PART_KEYS = ("part", "is_long", "open_role", "stays_open")


@dataclass(frozen=True)
class ChatTemplate:
    """Message markers, plus ``reserved`` control strings that must also be escaped in text."""

    open_message: str = "<s>"
    open_text: str = "<text>"
    next_text: str = "<more>"
    close_message: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]")

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(
                    f"{control!r} must have two or more characters, no backslash, and no first "
                    "character of a control string inside it."
                )
            if sum(other.startswith(control) for other in self.controls) > 1:
                raise ValueError(f"{control!r} is the start of another control string.")

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        markers = (
            self.open_message,
            self.open_text,
            self.next_text,
            self.close_message,
        )
        return (*markers, *self.reserved)

    def header(self, role: Column) -> Column:
        """Build the header that precedes the first text of a message."""
        return concat(lit(self.open_message), self.escape(role), lit(self.open_text))

    def escape(self, text: Column) -> Column:
        """Escape every control string in the text."""
        return regexp_replace(text, self._opener(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return regexp_replace(text, self._opener() + r"\\", "$1")

    def _opener(self) -> str:
        """Return a regex matching the first character of a control string at any escape depth."""
        patterns = (
            rf"{re.escape(text[0])}(?=\\*+{re.escape(text[1:])})"
            for text in self.controls
        )
        return f"({'|'.join(patterns)})"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
    bytes_per_part: int = BYTES_PER_PART,
) -> DataFrame:
    """Format (``conv_id``, ``turn``, ``role``, ``text``) rows as one row per conversation or part.

    The output has ``conv_id``, ``part`` (increasing from 0), the conversation's ``is_long`` flag,
    ``formatted`` and ``loss_spans``: the zero-based ``start`` and ``length``, in UTF-8 bytes, of
    each text whose role is in ``loss_roles``. ``open_role`` is the role of a message continued from
    an earlier part, or null if there is none.

    Each row holds at most ``turns_per_part`` turns and, excluding its last turn, at most
    ``bytes_per_part`` bytes of text.
    """
    if min(turns_per_part, bytes_per_part) < 1:
        raise ValueError("A part must have room for at least one turn and one byte.")
    normalized = turns.select(
        "conv_id",
        col("turn").isNull().alias("unnumbered"),
        "turn",
        coalesce(col("role"), lit("")).alias("role"),
        text_or_empty().alias("text"),
    )
    # Give short turns a minimum weight so that a single running total enforces both limits.
    weight = greatest(
        octet_length("text"), lit(math.ceil(bytes_per_part / turns_per_part))
    )
    totals = normalized.groupBy("conv_id").agg(F.sum(weight).alias("load"))
    long_conv_ids = materialize(
        totals.filter(col("load") > bytes_per_part).select("conv_id")
    )

    def format_single_part(df: DataFrame) -> DataFrame:
        defaults = (
            lit(0).cast("long"),
            lit(False),
            lit(None).cast("string"),
            lit(False),
        )
        keys = [value.alias(name) for name, value in zip(_PART_KEYS, defaults)]
        return _format_groups(df, keys, template, loss_roles)

    if long_conv_ids.isEmpty():
        return format_single_part(normalized)
    short_df = lookup_join(
        normalized, long_conv_ids, ["conv_id"], "anti", nulls_match=True
    )
    long_df = lookup_join(
        normalized, long_conv_ids, ["conv_id"], "semi", nulls_match=True
    )
    with_row_ids = materialize(long_df.withColumn("row", monotonically_increasing_id()))
    ordered = OrderedGroups.of(with_row_ids, ["conv_id"], [*_TURN_SORT_COLUMNS, "row"])
    part = floor(col("earlier") / bytes_per_part)
    assigned = materialize(
        ordered.sum_before("earlier", weight).withColumn("part", part)
    )
    parts = lookup_join(
        assigned, _get_part_boundaries(assigned), ["conv_id", "part"], nulls_match=True
    )
    parts = parts.withColumn("is_long", lit(True))
    return format_single_part(short_df).union(
        _format_groups(parts, _PART_KEYS, template, loss_roles)
    )


def parse_turns(
    formatted: Column,
    template: ChatTemplate = ChatTemplate(),
    open_role: Column | None = None,
) -> Column:
    """Parse formatted text into a (``role``, ``text``) array. Parts require their ``open_role``."""
    if open_role is not None:
        remainder = substr(formatted, lit(len(template.next_text) + 1))
        with_header = concat(template.header(open_role), remainder)
        formatted = when(open_role.isNull(), formatted).otherwise(with_header)

    def split_on(text: Column, marker: str) -> Column:
        return split(text, re.escape(marker))

    def parse_message(header_and_body: Column) -> Column:
        role = template.unescape(
            substr(header_and_body[0], lit(len(template.open_message) + 1))
        )
        return transform(
            split_on(header_and_body[1], template.next_text),
            lambda text: struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    messages = array_remove(split_on(formatted, template.close_message), "")
    return flatten(
        transform(
            messages, lambda msg: let(split_on(msg, template.open_text), parse_message)
        )
    )


def extract_loss_texts(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return an array of the unescaped texts covered by the loss mask."""

    def extract_spans(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = substr(
                data, (span["start"] + 1).cast("int"), span["length"].cast("int")
            )
            return template.unescape(span_bytes.cast("string"))

        return transform(spans, extract_span)

    return let(formatted.cast("binary"), extract_spans)


def audit_parts(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse each formatted row and compute counts and digests to reconcile with the source.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a line feed.
    ``loss_sha256`` hashes the unescaped texts covered by the loss mask. Lengths are in code points.
    """
    return _compute_digests(
        _parse_formatted_rows(formatted, template), "conv_id", "part"
    )


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute the same metrics as ``audit_parts``, with one row per conversation.

    Parts are parsed before the shuffle, but partial SHA-256 digests cannot be merged, so the texts
    of a long conversation must fit in one row. Use ``audit_parts`` if they might not.
    """

    def concat_parts(name: str) -> Column:
        sorted_parts = sort_array(collect_list(struct("part", name)))
        return concat_ws("", sorted_parts[name]).alias(name)

    parsed = _parse_formatted_rows(formatted, template)
    sums = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    texts = map(concat_parts, ("lines", "learned"))
    merged = parsed.filter("is_long").groupBy("conv_id").agg(*sums, *texts)
    return _compute_digests(parsed.filter(~col("is_long")), "conv_id").union(
        _compute_digests(merged, "conv_id")
    )


def _parse_formatted_rows(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    text = col("formatted")
    loss_text = concat_ws("", extract_loss_texts(text, col("loss_spans"), template))
    turns = parse_turns(text, template, col("open_role"))
    parsed = struct(turns.alias("turns"), loss_text.alias("learned"))
    newline = lit("\n")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], newline, turn["text"], newline)
    )
    keys = ("conv_id", "part", "is_long")
    return formatted.select(*keys, "formatted", inline(array(parsed))).select(
        *keys,
        size("turns").cast("long").alias("n_turns"),
        concat_ws("", lines).alias("lines"),
        "learned",
        F.length(text).cast("long").alias("formatted_chars"),
    )


def _compute_digests(parsed: DataFrame, *keys: str) -> DataFrame:
    return parsed.select(
        *keys,
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _get_part_boundaries(turns: DataFrame) -> DataFrame:
    """Find messages that span parts. The window processes only two roles per part, and no text."""
    window = Window.partitionBy("conv_id").orderBy("part")
    sort_key = struct(*_TURN_SORT_COLUMNS[:-1])
    first_role = col("first_role")
    last_role = col("last_role")
    boundary_roles = turns.groupBy("conv_id", "part").agg(
        F.min(sort_key)["role"].alias("first_role"),
        F.max(sort_key)["role"].alias("last_role"),
    )
    return boundary_roles.select(
        "conv_id",
        "part",
        when(lag(last_role).over(window) == first_role, first_role).alias("open_role"),
        lead(first_role).over(window).eqNullSafe(last_role).alias("stays_open"),
    )


def _format_groups(
    turns: DataFrame,
    keys: Sequence[Column | str],
    template: ChatTemplate,
    loss_roles: Sequence[str],
) -> DataFrame:
    sorted_turns = sort_array(collect_list(struct(*_TURN_SORT_COLUMNS)))
    grouped = turns.groupBy("conv_id", *keys).agg(sorted_turns.alias("turns"))

    def build_segments(messages: Column) -> Column:
        def format_message(message: Column, index: Column) -> Column:
            needs_header = (index > 0) | isnull("open_role")
            needs_end_marker = (index < size(messages) - 1) | ~col("stays_open")
            return _build_message_segments(
                message, needs_header, needs_end_marker, template, loss_roles
            )

        return flatten(transform(messages, format_message))

    messages = runs(
        col("turns"), lambda previous, turn: previous["role"] != turn["role"]
    )
    output_columns = inline(array(let(let(messages, build_segments), _concat_segments)))
    return grouped.select("*", output_columns).drop("turns", "stays_open")


def _build_message_segments(
    message: Column,
    needs_header: Column,
    needs_end_marker: Column,
    template: ChatTemplate,
    loss_roles: Sequence[str],
) -> Column:
    """Build one segment per turn of a message, with its escaped text and surrounding markers."""

    def build_segment(turn: Column, index: Column) -> Column:
        header = when(needs_header & (index == 0), template.header(turn["role"]))
        is_last = needs_end_marker & (index == size(message) - 1)
        return struct(
            header.otherwise(template.next_text).alias("before"),
            template.escape(turn["text"]).alias("text"),
            when(is_last, template.close_message).otherwise("").alias("after"),
            turn["role"].isin(*loss_roles).alias("learned"),
        )

    return transform(message, build_segment)


def _concat_segments(pieces: Column) -> Column:
    """Concatenate the segments and compute the byte spans of the loss mask."""

    def get_loss_span(segment: Column, end: Column) -> Column:
        length = octet_length(segment["text"]).cast("long")
        start = end - octet_length(segment["after"]) - length
        return when(
            segment["learned"], struct(start.alias("start"), length.alias("length"))
        )

    def build_output(rendered: Column) -> Column:
        end_offsets = cumulative_sum(
            transform(rendered, lambda text: octet_length(text))
        )
        spans = F.filter(
            zip_with(pieces, end_offsets, get_loss_span), lambda span: span.isNotNull()
        )
        return struct(
            concat_ws("", rendered).alias("formatted"), spans.alias("loss_spans")
        )

    return let(
        transform(pieces, lambda x: concat(x["before"], x["text"], x["after"])),
        build_output,
    )
