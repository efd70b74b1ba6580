"""Format conversations for fine-tuning, with round-trip validation against the chat template.

Each turn is rendered unescaped, parsed back and compared with its source. On a mismatch, its text
is escaped and checked again. The full conversation is then validated the same way, so message
text cannot inject or terminate a turn. Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    isnull,
    length,
    lit,
    octet_length,
    raise_error,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from tallymill.llm.chat_template import INSTRUCTION_TEMPLATE, ChatTemplate
from tallymill.llm.frames import let, empty_if_null


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    *,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as one string per conversation.

    Returns `conv_id`, `part`, `formatted`, `n_escaped` and `loss_mask`. The mask has a zero-based
    span for each message from `loss_roles`, in code points (`start`, `length`) and UTF-8 bytes.

    By default, each conversation must fit in a single row, with `part` 0. For unbounded ones, such
    as channel logs, set `turns_per_part`: turn t is then assigned to part t div `turns_per_part`,
    and the parts are built in separate tasks.

    Null text is treated as empty, and text is never truncated. Null and unknown roles are kept.
    Rows with a null `conv_id` form one conversation. Rows with a null `turn` sort last, or go to a
    null part if `turns_per_part` is set. Turns are not deduplicated; ties are ordered by role and
    text. Other columns are ignored, and empty input returns an empty result.
    """
    role = col("role").cast("string")
    text = empty_if_null("text")
    part = (
        expr(f"turn DIV {turns_per_part:d}") if turns_per_part else lit(0).cast("long")
    )
    validated_turns = turns.select(
        "conv_id",
        part.alias("part"),
        "turn",
        role.alias("role"),
        _escape_if_needed(template, role, text).alias("content"),
        octet_length(text).alias("source_bytes"),
        _turn_hash(role, text).alias("source_hash"),
    )
    conversations = (
        validated_turns.select(
            "conv_id",
            "part",
            _render_turn_with_offsets(template, loss_roles).alias("piece"),
        )
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list("piece")).alias("pieces"))
    )

    def validate_round_trip(formatted: Column) -> Column:
        parsed = template.parse(formatted)
        hashes = transform(parsed, lambda turn: _turn_hash(turn["role"], turn["text"]))
        failure = raise_error("A conversation does not parse back to its turns.")
        return when(hashes == col("pieces.source_hash"), formatted).otherwise(failure)

    return conversations.select(
        "conv_id",
        "part",
        let(
            concat_ws("", lit(template.begin), "pieces.rendered"), validate_round_trip
        ).alias("formatted"),
        size(F.filter("pieces.escaped", lambda flag: flag))
        .cast("long")
        .alias("n_escaped"),
        array_compact("pieces.span").alias("loss_mask"),
    )


def extract_masked_texts(
    formatted: Column, loss_mask: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> Column:
    """Return the unescaped text of each loss mask span. Slicing by bytes keeps runtime linear."""

    def extract_span(encoded: Column, span: Column) -> Column:
        span_bytes = substr(
            encoded, (span["byte_start"] + 1).cast("int"), span["byte_length"]
        )
        return template.unescape(span_bytes.cast("string"))

    return let(
        formatted.cast("binary"),
        lambda encoded: transform(loss_mask, lambda span: extract_span(encoded, span)),
    )


def _escape_if_needed(template: ChatTemplate, role: Column, text: Column) -> Column:
    """Return the text if the turn round-trips, else its escaped form; raise if neither does."""
    expected = array(struct(role.alias("role"), text.alias("text")))
    prefix = concat(lit(template.begin), template.opener(role))
    suffix = template.closer(role)

    def try_round_trip(content: Column) -> Column:
        return when(
            let(concat(prefix, content, suffix), template.parse) == expected, content
        )

    attempts = [
        let(content, try_round_trip) for content in (text, template.escape(text))
    ]
    return coalesce(
        *attempts, raise_error("A turn does not parse back, even when escaped.")
    )


def _turn_hash(role: Column, text: Column) -> Column:
    return xxhash64(isnull(role), role, text)


def _render_turn_with_offsets(
    template: ChatTemplate, loss_roles: Sequence[str]
) -> Column:
    """Render a turn and compute its content offsets. The resulting structs sort by end offset."""
    role, content = col("role"), col("content")
    content_with_suffix = concat(content, template.closer(role))
    rendered = concat(template.opener(role), content_with_suffix)
    running_window = (
        Window.partitionBy("conv_id", "part")
        .orderBy(asc_nulls_last("turn"), asc_nulls_last("role"), "content")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    end = len(template.begin) + F.sum(length(rendered)).over(running_window)
    byte_end = len(template.begin.encode()) + F.sum(octet_length(rendered)).over(
        running_window
    )
    span = struct(
        (end - length(content_with_suffix)).alias("start"),
        length(content).alias("length"),
        (byte_end - octet_length(content_with_suffix)).alias("byte_start"),
        octet_length(content).alias("byte_length"),
    )
    return struct(
        end.alias("end"),
        rendered.alias("rendered"),
        "source_hash",
        (octet_length(content) > col("source_bytes")).alias("escaped"),
        when(role.isin(list(loss_roles)), span).alias("span"),
    )
