"""Render conversations with a chat template and a loss mask, using only Spark expressions.

A message is `<|im_start|>ROLE`, a newline, its text, `<|im_end|>` and a newline. Consecutive turns
with the same role are merged into one message, separated by `<|im_sep|>`. Within a text, `<|` is
escaped by inserting a backslash after the `<`, as is `<\\|` and so on. All other text is unchanged.
This prevents text from being mistaken for a marker, so the original turns can be recovered.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    format_string,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from dockwind.workspace import with_join_hint, written

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
TURNS_PER_PART = 256

_MESSAGES_SCHEMA = "array<struct<role: string, texts: array<string>>>"
_SPANS_SCHEMA = "array<struct<start: int, length: int>>"


def escape_markers(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape_markers(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_chats(
    turns: DataFrame, trained_role: str = "assistant", part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Return one row per `conv_id` and `part`, with its formatted `text` and `loss_spans`.

    A part covers `part_turns` turn numbers, so most conversations fit in part 0, while very long
    ones are split across rows and tasks. A span has a zero-based `start` and a `length` in code
    points, and covers the text of one `trained_role` turn, excluding markers.

    Rows are ordered by `turn`, then role and text; rows with a null turn come first in part 0. A
    null role or text is treated as empty, and roles are percent-encoded. Duplicate rows are kept as
    separate turns. Rows with a null `conv_id` form one conversation. Other columns are ignored.
    """
    turn = struct(
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    segments = transform(
        _merge_turns(col("turns")), lambda msg: _message_segments(msg, trained_role)
    )
    return (
        turns.select(
            "conv_id", _part_index(part_turns).alias("part"), turn.alias("turn")
        )
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .select("conv_id", "part", flatten(segments).alias("pieces"))
        .select(
            "conv_id",
            "part",
            array_join("pieces.text", "").alias("text"),
            _compute_loss_spans(col("pieces")).alias("loss_spans"),
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into an array of turns, each with a `role` and `text`."""

    def parse_message(message: Column) -> Column:
        header = substring_index(message, "\n", 1)
        role = url_decode(substr(header, lit(len(START) + 1)))
        texts = split(substr(message, F.length(header) + 2), rf"\Q{SEPARATOR}\E")
        return zip_with(
            array_repeat(role, size(texts)),
            texts,
            lambda role_name, escaped: struct(
                role_name.alias("role"), unescape_markers(escaped).alias("text")
            ),
        )

    messages = array_remove(split(text, rf"\Q{END}\E"), "")
    return flatten(transform(messages, parse_message))


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape_markers(
            substring(text, span["start"] + 1, span["length"])
        ),
    )


def compute_chat_digests(
    turns: DataFrame, part_turns: int = TURNS_PER_PART
) -> DataFrame:
    """Format and re-parse each conversation, returning counts and digests to audit the template.

    `turns_sha256` hashes the role and text of every turn, each followed by a newline, and
    `loss_sha256` hashes the text in the loss spans. Partial SHA-256 digests cannot be combined, so
    each multi-part conversation is reassembled in one task. Single-part conversations skip this.
    """

    def round_trip(turns_df: DataFrame) -> DataFrame:
        lines = transform(
            "turns", lambda t: format_string("%s\n%s\n", t["role"], t["text"])
        )
        return (
            format_chats(turns_df, part_turns=part_turns)
            .withColumn("turns", parse_turns(col("text")))
            .select(
                "conv_id",
                "part",
                size("turns").cast("bigint").alias("n_turns"),
                F.length("text").cast("bigint").alias("formatted_chars"),
                array_join(lines, "").alias("said"),
                array_join(
                    extract_loss_texts(col("text"), col("loss_spans")), ""
                ).alias("masked"),
            )
        )

    def concat_parts(name: str) -> Column:
        parts = sort_array(collect_list(struct("part", name)))
        return array_join(parts[name], "").alias(name)

    turns = turns.select("conv_id", "turn", "role", "text")
    overflow_turns = turns.filter(_part_index(part_turns) != 0)
    multi_part_ids = with_join_hint(
        written(overflow_turns.selectExpr("conv_id AS long_id").distinct())
    )
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    single_part = round_trip(
        turns.join(multi_part_ids, join_condition, "left_anti")
    ).drop("part")
    multi_part = (
        round_trip(turns.join(multi_part_ids, join_condition, "left_semi"))
        .groupBy("conv_id")
        .agg(
            F.sum("n_turns").alias("n_turns"),
            F.sum("formatted_chars").alias("formatted_chars"),
            concat_parts("said"),
            concat_parts("masked"),
        )
    )
    return single_part.unionByName(multi_part).select(
        "conv_id",
        "n_turns",
        sha2("said", 256).alias("turns_sha256"),
        F.length("masked").cast("bigint").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _part_index(part_turns: int) -> Column:
    return expr(f"greatest(turn, 0) div {part_turns}")


def _merge_turns(turns: Column) -> Column:
    """Convert ordered turns to messages, merging consecutive turns with the same role."""

    def append_turn(messages: Column, turn: Column) -> Column:
        def make_message(texts: Column) -> Column:
            return struct(turn["role"].alias("role"), texts.alias("texts"))

        last = try_element_at(messages, lit(-1))
        text = escape_markers(turn["text"])
        preceding = F.slice(messages, 1, size(messages) - 1)
        merged = array_append(
            preceding, make_message(array_append(last["texts"], text))
        )
        appended = array_append(messages, make_message(array(text)))
        return when(last["role"] == turn["role"], merged).otherwise(appended)

    return aggregate(turns, array().cast(_MESSAGES_SCHEMA), append_turn)


def _message_segments(message: Column, trained_role: str) -> Column:
    """Split a message into alternating marker and text segments, each with a `trained` flag."""

    def make_segment(text: Column, is_trained: Column) -> Column:
        return struct(text.alias("text"), is_trained.alias("trained"))

    def prepend_marker(text: Column, index: Column) -> Column:
        header = concat(lit(START), url_encode(message["role"]), lit("\n"))
        marker = when(index == 0, header).otherwise(SEPARATOR)
        return array(
            make_segment(marker, lit(False)),
            make_segment(text, message["role"] == trained_role),
        )

    body = flatten(transform(message["texts"], prepend_marker))
    return array_append(body, make_segment(lit(END), lit(False)))


def _compute_loss_spans(segments: Column) -> Column:
    def make_state(end: Column, spans: Column) -> Column:
        return struct(end.alias("end"), spans.alias("spans"))

    def add_segment(acc: Column, segment: Column) -> Column:
        length = F.length(segment["text"])
        span = struct(acc["end"].alias("start"), length.alias("length"))
        spans = when(segment["trained"], array_append(acc["spans"], span))
        return make_state(acc["end"] + length, spans.otherwise(acc["spans"]))

    initial_state = make_state(lit(0), array().cast(_SPANS_SCHEMA))
    return aggregate(segments, initial_state, add_segment, lambda acc: acc["spans"])
