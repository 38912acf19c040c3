r"""A lossless chat template with a loss mask over the assistant's messages.

    <turn role="user">Is <\/turn> a tag?</turn>
    <turn role="assistant">Not with that backslash.</turn>

In message text, `<turn` and `</turn` are escaped with a backslash after the bracket, and already
escaped tags get one more. Text can therefore never open or close a turn and is otherwise unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.texts import text_or_empty

_BEFORE_ROLE = '<turn role="'
_AFTER_ROLE = '">'
_END_OF_TURN = "</turn>\n"


def escape(text: Column) -> Column:
    """Escape the template's turn tags in `text`."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse `escape`."""
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def format_turns(
    turns: DataFrame,
    conversation_key: Sequence[str],
    carried: Sequence[str] = (),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Aggregate `(turn, role, text)` rows into one row per `conversation_key`.

    The output has the `carried` pass-through columns, the `formatted` text and `loss_spans`: the
    zero-based `start` and `length`, in code points, of each message from `trained_roles`. Null
    roles and texts are treated as empty. Nothing is truncated, so a conversation must fit in a row.
    """
    header = F.concat(
        F.lit(_BEFORE_ROLE), F.url_encode(text_or_empty("role")), F.lit(_AFTER_ROLE)
    )
    formatted_turns = turns.select(
        *conversation_key,
        *carried,
        "turn",
        F.col("role").isin(*trained_roles).alias("is_trained"),
        F.length(header).alias("header_length"),
        F.concat(header, escape(text_or_empty("text")), F.lit(_END_OF_TURN)).alias(
            "part"
        ),
    )
    window = Window.partitionBy(*conversation_key).orderBy("turn", "part")
    offset = F.sum(F.length("part")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct(
        (F.col("ahead") + F.col("header_length")).alias("start"),
        (F.length("part") - F.col("header_length") - len(_END_OF_TURN)).alias("length"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("ahead", "part")))
    return (
        formatted_turns.withColumn("ahead", F.zeroifnull(offset))
        .groupBy(*conversation_key)
        .agg(
            *(F.first(name).alias(name) for name in carried),
            F.array_join(sorted_turns["part"], "").alias("formatted"),
            F.sort_array(F.collect_list(F.when(F.col("is_trained"), span))).alias(
                "loss_spans"
            ),
        )
    )


def parse_turns(formatted: Column | str) -> Column:
    """Parse a formatted conversation back into its original `(role, text)` turns."""

    def parse_turn(turn: Column) -> Column:
        role = F.regexp_extract(turn, f'^{_BEFORE_ROLE}([^"]*)', 1)
        text = F.substr(turn, F.instr(turn, ">") + 1)
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, _END_OF_TURN), ""), parse_turn)


def extract_loss_span_texts(
    formatted: Column | str, loss_spans: Column | str
) -> Column:
    """Return the unescaped text of each span in the loss mask."""

    # Spark's substring scans from the start on each call, which is quadratic in long conversations.
    @F.arrow_udf("array<string>")
    def slice_spans(texts: pa.Array, masks: pa.Array) -> pa.Array:
        span_texts = [
            [text[span["start"] : span["start"] + span["length"]] for span in spans]
            for text, spans in zip(texts.to_pylist(), masks.to_pylist())
        ]
        return pa.array(span_texts, pa.list_(pa.string()))

    return F.transform(slice_spans(formatted, loss_spans), unescape)
