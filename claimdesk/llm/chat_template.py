"""Chat template formatting, loss masking and parsing, using only native Spark expressions.

A turn consists of ``<|im_start|>``, the role, a newline, the text, ``<|im_end|>`` and a newline. Roles
and texts are escaped so they cannot contain special tokens, which always begin with ``<|``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    ceil,
    col,
    collect_list,
    concat,
    floor,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from claimdesk.llm.expressions import let, text_or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
TURNS_PER_PART = 1000

# Order matters: escaping applies these in order, and unescaping in reverse.
_TEXT_ESCAPES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))
_CHUNK = 1024


def format_branches(branches: DataFrame) -> DataFrame:
    """Apply the chat template to the output of `reply_trees.select_best_branches`.

    Returns ``conv_id, branch, branch_score, formatted, loss_spans``. ``loss_spans`` holds the 0-based
    ``start`` and the ``length``, in code points, of each assistant text within ``formatted``. Null roles
    and texts are treated as empty. Each conversation becomes one row and must fit in a single task;
    use `format_in_parts` to avoid this limit.
    """
    return _format_turns(branches, "conv_id", "branch")


def format_in_parts(
    branches: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Format like `format_branches`, with one row per 0-based ``part`` of at most ``turns_per_part`` turns.

    This distributes a long conversation across tasks. Concatenating the parts gives the full text.
    ``loss_spans`` offsets are relative to the start of each part.
    """
    if turns_per_part < 1:
        raise ValueError("a part must be able to hold a turn")
    return _format_turns(
        branches.withColumn("part", floor(col("place") / turns_per_part)),
        "conv_id",
        "branch",
        "part",
    )


def _format_turns(branches: DataFrame, *group_cols: str) -> DataFrame:
    header = concat(
        lit(TURN_START), _escape(text_or_empty("role"), _ROLE_ESCAPES), lit("\n")
    )
    body = _escape(text_or_empty(), _TEXT_ESCAPES)
    turns = branches.withColumns(
        {"turn": concat(header, body, lit(TURN_END)), "length": length(body)}
    )
    cumulative_length = F.sum(length("turn")).over(
        Window.partitionBy(*group_cols).orderBy("place")
    )
    turns = turns.withColumn(
        "start", (cumulative_length - len(TURN_END) - col("length")).cast("int")
    )
    loss_span = when(col("role") == TRAINED_ROLE, struct("start", "length"))
    return turns.groupBy(*group_cols, "branch_score").agg(
        array_join(sort_array(collect_list(struct("place", "turn")))["turn"], "").alias(
            "formatted"
        ),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation back into the original ``role`` and ``text`` of each turn."""

    def parse_turn(parts: Column) -> Column:
        body = left(parts[1], length(parts[1]) - len(TURN_END))
        role = _unescape(parts[0], _ROLE_ESCAPES)
        text = _unescape(body, _TEXT_ESCAPES)
        return struct(role.alias("role"), text.alias("text"))

    turns = array_remove(split(formatted, re.escape(TURN_START)), "")
    return transform(turns, lambda turn: let(split(turn, "\n", 2), parse_turn))


def extract_span_text(formatted: Column, spans: Column) -> Column:
    """Extract and unescape the text of each span, and concatenate the results without a separator."""

    def extract_span(chunks: Column, span: Column) -> Column:
        first_chunk = floor(span["start"] / _CHUNK).cast("int")
        offset = span["start"] % _CHUNK
        span_chunks = F.slice(
            chunks,
            first_chunk + 1,
            ceil((offset + span["length"]) / _CHUNK).cast("int"),
        )
        return _unescape(
            substring(array_join(span_chunks, ""), offset + 1, span["length"]),
            _TEXT_ESCAPES,
        )

    # Seeking to a code point scans from the start of the string, so split the string into chunks first.
    return let(
        regexp_extract_all(formatted, lit(f"(?s).{{1,{_CHUNK}}}"), 0),
        lambda chunks: array_join(
            transform(spans, lambda span: extract_span(chunks, span)), ""
        ),
    )


def _escape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    for raw, escaped in escapes:
        text = replace(text, lit(raw), lit(escaped))
    return text


def _unescape(text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    return _escape(text, tuple((escaped, raw) for raw, escaped in reversed(escapes)))
