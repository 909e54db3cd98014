"""Turn the event logs of a chat service into training texts with a loss mask, using built-in functions only.

An event has ``conv_id``, ``turn``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``. The first three name its
message; messages are ordered by turn, nulls first, then by the ``seq`` of their first event, and only then by role and
text. In the order of ``seq``, events act by kind:

* ``message``, ``edit`` and ``regenerate`` replace the message's text with their own,
* ``delta`` appends its text, and
* ``delete`` withdraws the message until an event replaces its text again.

Events of other kinds are ignored, and an event that is delivered twice counts once. Among events with the same
``seq`` deltas come last, and otherwise kind and text decide. A null ``seq`` comes first, a null text is empty, and
a null ``conv_id`` names one conversation. A message has the last role that its events name, or an empty one.

The log is shuffled once, by conversation. A conversation is cut into parts of ``turns_per_part`` turn numbers, so that
an endless one fills no task or row; its parts, in order, concatenate to the whole.
"""

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 256
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

_EVENT_KINDS = ["message", "edit", "regenerate", "delta", "delete"]
_PART_KEY = ["conv_id", "part"]
_MESSAGE_KEY = [*_PART_KEY, "turn", "message_id"]
# Every control string starts with "<|", and a line break ends a role. The escape character comes first.
_TEXT_ESCAPES = [("&", "&amp;"), ("<|", "&lt;|")]
_ROLE_ESCAPES = [*_TEXT_ESCAPES, ("\n", "&#10;")]


def format_conversations(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Fold a log into its final messages and `render` them. Further columns of the log are ignored."""
    return render_conversations(resolve_final_messages(events, turns_per_part))


def resolve_final_messages(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """The ``conv_id``, ``part``, ``turn``, ``message_id``, ``first_seq``, ``role`` and final ``text`` of messages."""
    log = (
        events.filter(F.col("kind").isin(_EVENT_KINDS))
        .withColumn("part", F.floor(F.col("turn") / turns_per_part))
        .withColumn("seq", F.coalesce(F.col("seq").cast("bigint"), F.lit(-(2**63))))
        .select(
            *_MESSAGE_KEY,
            "seq",
            "kind",
            "role",
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .repartition(*_PART_KEY)
    )
    is_delta = F.col("kind") == "delta"
    # Deltas before the last replacement are void. Leaving them out bounds a message's state by its final text.
    last_replacement = F.max(F.when(~is_delta, F.col("seq"))).over(
        Window.partitionBy(_MESSAGE_KEY)
    )
    counts = is_delta & F.coalesce(F.col("seq") >= last_replacement, F.lit(True))
    folded = (
        log.withColumn("counts", counts)
        .groupBy(_MESSAGE_KEY)
        .agg(
            F.max(F.when(~is_delta, F.struct("seq", "kind", "text"))).alias("base"),
            F.sort_array(
                F.collect_set(F.when(F.col("counts"), F.struct("seq", "text")))
            ).alias("deltas"),
            F.max(F.when(F.isnotnull("role"), F.struct("seq", "role")))["role"].alias(
                "role"
            ),
            F.min("seq").alias("first_seq"),
        )
    )
    return folded.filter(~F.col("base.kind").eqNullSafe("delete")).select(
        *_MESSAGE_KEY,
        "first_seq",
        F.coalesce("role", F.lit("")).alias("role"),
        F.concat_ws("", "base.text", "deltas.text").alias("text"),
    )


def render_conversations(messages: DataFrame) -> DataFrame:
    """Per ``conv_id`` and ``part``: the ``text`` with marked turns, and the ``loss_spans`` to train on.

    A span covers exactly the escaped text of an assistant's message, in code points from 0, the end excluded.
    """
    head = F.concat(
        F.lit(TURN_START), _escape(F.col("role"), _ROLE_ESCAPES), F.lit("\n")
    )
    turns = messages.withColumns(
        {"head": head, "body": _escape(F.col("text"), _TEXT_ESCAPES)}
    )
    whole = F.concat("head", "body", F.lit(TURN_END))
    in_order = Window.partitionBy(_PART_KEY).orderBy(
        "turn", "first_seq", "role", "text"
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.withColumn(
        "end", F.sum(F.length(whole)).over(so_far) - len(TURN_END)
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    return placed.groupBy(_PART_KEY).agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("end", whole.alias("whole"))))[
                "whole"
            ],
            "",
        ).alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("role") == TRAINED_ROLE, span))).alias(
            "loss_spans"
        ),
    )


def parse_turns(text: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a rendered text, as they were before rendering."""
    pattern = f"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"

    def turn(role: Column, body: Column) -> Column:
        return F.struct(
            _unescape(role, _ROLE_ESCAPES).alias("role"),
            _unescape(body, _TEXT_ESCAPES).alias("text"),
        )

    return F.zip_with(
        *(F.regexp_extract_all(text, F.lit(pattern), group) for group in (1, 2)), turn
    )


def extract_loss_span_texts(text: Column, loss_spans: Column) -> Column:
    """What lies under each span of the loss mask, unescaped."""

    def under(span: Column) -> Column:
        return _unescape(
            text.substr(span["start"] + 1, span["end"] - span["start"]), _TEXT_ESCAPES
        )

    return F.transform(loss_spans, under)


def _escape(text: Column, escapes: list[tuple[str, str]]) -> Column:
    return reduce(
        lambda so_far, pair: F.replace(so_far, *map(F.lit, pair)), escapes, text
    )


def _unescape(text: Column, escapes: list[tuple[str, str]]) -> Column:
    return _escape(text, [(escaped, plain) for plain, escaped in reversed(escapes)])
