r"""Render conversations as training text with round-trip validation, using only Spark SQL expressions.

A turn is ``### <role>: <text></turn>`` followed by a newline. Each turn is first rendered unescaped and parsed back.
If the result differs from the source, the turn is rendered with its markers escaped, and if that also fails, with its
backslashes escaped too. This prevents a text from injecting a turn while leaving most texts unchanged.

Escaping inserts a backslash inside the marker: ``##\# ``, ``<\/turn>``, ``:\ `` in a role, and ``\\`` for a backslash.
"""

import functools
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coldshelf.functions.columns import bind_once
from coldshelf.llm.frames import prefix_sums, text_or_empty, join_lookup
from coldshelf.operators.windows import with_running_total, with_range_bucket
from coldshelf.session import parallelism
from coldshelf.sources.scratch import materialize

TURN_START = "### "
ROLE_END = ": "
TURN_END = "</turn>"
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 1_024

_BUCKET_KEY_LENGTH = 256
_TURN_SUFFIX = TURN_END + "\n"
_TEXT_ESCAPES = {TURN_START: r"##\# ", TURN_END: r"<\/turn>"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, ROLE_END: r":\ "}
_BACKSLASH_ESCAPE = {"\\": "\\\\"}
_ESCAPED_CHARACTER = r"\\([\\#/ ])"
# (role, text) replacements, ordered from no escaping to full escaping, which always round-trips.
_ESCAPE_LEVELS = (
    ({}, {}),
    (_ROLE_ESCAPES, _TEXT_ESCAPES),
    (_BACKSLASH_ESCAPE | _ROLE_ESCAPES, _BACKSLASH_ESCAPE | _TEXT_ESCAPES),
)


def format_conversations(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format conversations as training examples: ``conv_id``, ``is_cut``, ``part``, ``formatted`` and ``loss_mask``.

    ``turns_df`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The loss mask lists
    the ``start`` and exclusive ``end`` of each assistant text as UTF-8 byte offsets. Each complete example is parsed
    again and compared with its source, and the job fails on a mismatch.

    Each example is one row, so a conversation with more than ``turns_per_part`` turns is split into parts of at most
    that many turns, regardless of turn numbering, and flagged with ``is_cut``. Parts are numbered from 0 and their
    texts concatenate to the full conversation. An unsplit conversation has ``part`` 0.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and then text, and
    duplicate rows are kept as repeated turns. Rows with a null id form one conversation. Empty input returns no rows.
    """
    if turns_per_part < 1:
        raise ValueError("a part must hold at least one turn")
    role, text = (text_or_empty(name).alias(name) for name in ("role", "text"))
    source = F.struct(F.isnull("turn").alias("unnumbered"), "turn", role, text)
    examples_df = (
        _group_into_parts(
            turns_df.select("conv_id", source.alias("source")), turns_per_part
        )
        .withColumn(
            "rendered",
            F.transform("turns", lambda turn: render_turn(turn.role, turn.text)),
        )
        .withColumn("joined", F.array_join("rendered", ""))
    )
    expected_turns = F.transform(
        "turns", lambda turn: turn.dropFields("unnumbered", "turn")
    )
    round_trip_error = F.raise_error(
        F.format_string("conversation %s does not parse back", "conv_id")
    )
    formatted = F.when(
        parse_turns(F.col("joined")) == expected_turns, F.col("joined")
    ).otherwise(round_trip_error)
    mask = _build_loss_mask(F.col("rendered"))
    return examples_df.select(
        "conv_id",
        "is_cut",
        "part",
        formatted.alias("formatted"),
        mask.alias("loss_mask"),
    )


def render_turn(role: Column, text: Column) -> Column:
    """Render a turn with the lowest escape level that round-trips through the parser."""
    expected = F.array(F.struct(role.alias("role"), text.alias("text")))

    def try_render(
        role_escapes: Mapping[str, str], text_escapes: Mapping[str, str]
    ) -> Column:
        parts = (
            F.lit(TURN_START),
            _escape(role, role_escapes),
            F.lit(ROLE_END),
            _escape(text, text_escapes),
            F.lit(_TURN_SUFFIX),
        )
        return bind_once(
            F.concat(*parts),
            lambda rendered: F.when(parse_turns(rendered) == expected, rendered),
        )

    return F.coalesce(*(try_render(*escapes) for escapes in _ESCAPE_LEVELS))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each turn. Every unescaped marker is a delimiter."""

    def parse_turn(segment: Column) -> Column:
        role_and_text = F.split(
            F.substring_index(segment, TURN_END, 1), re.escape(ROLE_END), 2
        )
        return bind_once(
            F.transform(role_and_text, _unescape),
            lambda unescaped: F.struct(
                F.get(unescaped, 0).alias("role"), F.get(unescaped, 1).alias("text")
            ),
        )

    return F.transform(
        F.filter(F.split(formatted, re.escape(TURN_START)), lambda _, index: index > 0),
        parse_turn,
    )


def extract_trained_texts(formatted: Column, loss_mask: Column) -> Column:
    """Extract and unescape the spans of a formatted text that the loss is computed on."""

    def extract_spans(encoded: Column) -> Column:
        return F.transform(
            loss_mask,
            lambda span: _unescape(
                encoded.substr(span.start + 1, span.end - span.start).cast("string")
            ),
        )

    return bind_once(formatted.cast("binary"), extract_spans)


def _group_into_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Group sorted ``turns`` by ``conv_id``, ``is_cut`` and ``part``. Detecting long conversations reads only ids."""

    def group_as_single_part(short_df: DataFrame) -> DataFrame:
        grouped_df = short_df.groupBy("conv_id").agg(
            F.sort_array(F.collect_list("source")).alias("turns")
        )
        return grouped_df.withColumns(
            {"is_cut": F.lit(False), "part": F.lit(0).cast("long")}
        )

    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns_df.withColumn("conversation", F.struct("conv_id"))
    long_df = materialize(
        keyed_df.groupBy("conversation")
        .count()
        .filter(F.col("count") > turns_per_part),
        "long-chats",
    )
    if long_df.isEmpty():
        return group_as_single_part(turns_df)
    joined_df = join_lookup(keyed_df, long_df, "conversation", F.col("source"))
    distinct_df = (
        joined_df.filter(F.isnotnull("count"))
        .groupBy("conversation", "source")
        .agg(F.count("*").alias("copies"))
    )
    split_df = _split_long_conversations(
        materialize(distinct_df, "long-turns"), turns_per_part
    ).withColumn("is_cut", F.lit(True))
    return group_as_single_part(joined_df.filter(F.isnull("count"))).unionByName(
        split_df
    )


def _split_long_conversations(distinct_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long conversations into parts, given each distinct ``source`` turn and its number of ``copies``.

    Positions are computed in range buckets and duplicates are expanded only within their part, so no task has to
    collect an entire conversation.
    """
    text_prefix = F.substring("source.text", 1, _BUCKET_KEY_LENGTH)
    bucket_key = F.struct(
        "conversation", F.col("source").withField("text", text_prefix).alias("source")
    )
    positions_df = with_running_total(
        with_range_bucket(distinct_df, bucket_key),
        "end",
        F.col("copies"),
        ["source"],
        ["conversation"],
    )

    start = F.col("end") - F.col("copies")
    end = F.col("end")
    part_start = F.col("part") * turns_per_part
    parts = F.sequence(
        *(
            F.call_function("div", position, F.lit(turns_per_part))
            for position in (start, end - 1)
        )
    )
    copies_in_part = F.least(end, part_start + turns_per_part) - F.greatest(
        start, part_start
    )
    runs = F.sort_array(
        F.collect_list(F.struct("source", copies_in_part.cast("int").alias("copies")))
    )
    return (
        positions_df.select(
            "conversation.conv_id",
            "source",
            "copies",
            "end",
            F.explode(parts).alias("part"),
        )
        .repartition(parallelism(distinct_df.sparkSession), "conv_id", "part")
        .groupBy("conv_id", "part")
        .agg(
            F.flatten(
                F.transform(runs, lambda run: F.array_repeat(run.source, run.copies))
            ).alias("turns")
        )
    )


def _build_loss_mask(rendered: Column) -> Column:
    role_prefix = TURN_START + TRAINED_ROLE + ROLE_END

    def build_span(turn: Column, end: Column) -> Column:
        start = end - F.octet_length(turn) + len(role_prefix)
        return F.when(
            turn.startswith(role_prefix),
            F.struct(start.alias("start"), (end - len(_TURN_SUFFIX)).alias("end")),
        )

    end_offsets = prefix_sums(F.transform(rendered, lambda turn: F.octet_length(turn)))
    return F.array_compact(F.zip_with(rendered, end_offsets, build_span))


def _escape(text: Column, escapes: Mapping[str, str]) -> Column:
    return functools.reduce(
        lambda acc, marker: F.replace(acc, F.lit(marker), F.lit(escapes[marker])),
        escapes,
        text,
    )


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED_CHARACTER, "$1")
