"""Convert chat logs to training text with a loss mask, using built-in Spark functions.

A log has one row per event, with these columns:

- ``conv_id``, ``turn`` and ``message_id``: the target message and its position in a conversation.
- ``seq``: the event's sequence number within that message.
- ``kind``: ``message`` sets the initial text, ``delta`` appends to it, ``edit`` and
  ``regenerate`` replace it, and ``delete`` removes the message until its text is set again.
- ``role`` and ``text``.

Logs are partitioned by conversation and by ``part``, a fixed-size range of turn numbers, so a very
long conversation is spread across many tasks. Compaction and rendering need only that one shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.llm.spans import running_sums, with_text_slicer
from cowatch.llm.texts import sanitized_text

# Events with the same sequence number are applied in this order.
EVENT_KINDS = ("message", "edit", "regenerate", "delta", "delete")
TURNS_PER_PART = 256

# A turn is rendered as <turn>role<says>text</turn> followed by a newline.
TURN_START = "<turn>"
TEXT_START = "<says>"
TURN_END = "</turn>\n"
# Lookahead for the rest of a marker after its "<", including already escaped markers.
MARKER_LOOKAHEAD = r"(?=\\*+(?:turn|says|/turn)>)"


def turns_to_events(turns: DataFrame) -> DataFrame:
    """Convert finalized ``conv_id``, ``turn``, ``role`` and ``text`` rows to an event log.

    Every row becomes a separate message, including duplicate rows.
    """
    return turns.select(
        "conv_id",
        "turn",
        F.monotonically_increasing_id().alias("message_id"),
        F.lit(0).alias("seq"),
        F.lit("message").alias("kind"),
        "role",
        "text",
    )


def compact_events(
    events: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the final ``conv_id``, ``part``, ``turn``, ``role`` and ``text`` of each message.

    Events are deduplicated, and those with an unknown or null kind are dropped. A null ``seq``
    sorts first, and ties are broken by ``EVENT_KINDS`` order, then by text. A message takes the
    last non-empty role in its events, or an empty string. Null keys are grouped like any other.
    """
    event = F.struct(
        "seq",
        F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind")).alias("precedence"),
        "kind",
        sanitized_text().alias("text"),
        sanitized_text("role").alias("role"),
    )
    part = F.floor(F.col("turn") / turns_per_part)
    logs = (
        events.filter(F.col("kind").isin(*EVENT_KINDS))
        .select(
            "conv_id", part.alias("part"), "turn", "message_id", event.alias("event")
        )
        .repartition("conv_id", "part")
        .groupBy("conv_id", "part", "turn", "message_id")
        .agg(F.sort_array(F.collect_set("event")).alias("log"))
    )
    log = F.col("log")
    # Any non-delta event supersedes all earlier events.
    reset_indices = F.transform(
        log.kind, lambda kind, i: F.when(kind != "delta", i).otherwise(0)
    )
    last_reset = F.array_max(reset_indices)
    text = F.array_join(F.slice(log.text, last_reset + 1, F.size(log)), "")
    role = F.aggregate(
        log.role, F.lit(""), lambda acc, x: F.when(x != "", x).otherwise(acc)
    )
    return logs.filter(F.get(log.kind, last_reset) != "delete").select(
        "conv_id", "part", "turn", role.alias("role"), text.alias("text")
    )


def render_conversations(
    messages: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Return ``conv_id``, ``part``, the ``formatted`` text and its ``loss_spans``.

    A conversation consists of its parts in ascending order, with the null part (messages without a
    turn number) last. Ties on turn number are broken by role, then text. The spans hold the
    ``start`` and ``end`` of each text from ``trained_roles``, as code point offsets into the part.
    """
    sorted_messages = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))

    def render_turn(message: Column) -> Column:
        return F.struct(
            F.concat(F.lit(TURN_START), escape(message.role), F.lit(TEXT_START)).alias(
                "head"
            ),
            escape(message.text).alias("body"),
            message.role.isin(*trained_roles).alias("trained"),
        )

    def build_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        span = F.struct((end - F.length(turn.body)).alias("start"), end.alias("end"))
        return F.when(turn.trained, span)

    parts = messages.groupBy("conv_id", "part").agg(
        F.transform(sorted_messages, render_turn).alias("turns")
    )
    texts = F.transform(
        "turns", lambda turn: F.concat(turn.head, turn.body, F.lit(TURN_END))
    )
    end_offsets = running_sums(F.transform(texts, lambda text: F.length(text)))
    spans = F.filter(
        F.zip_with("turns", end_offsets, build_loss_span), lambda span: span.isNotNull()
    )
    return parts.select(
        "conv_id",
        "part",
        F.array_join(texts, "").alias("formatted"),
        spans.alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into the ``role`` and ``text`` of each turn."""

    def parse_turn(rendered_turn: Column) -> Column:
        head, body = (
            F.substring_index(rendered_turn, TEXT_START, side) for side in (1, -1)
        )
        role = F.substr(head, F.lit(len(TURN_START) + 1))
        return F.struct(unescape(role).alias("role"), unescape(body).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the training target: the unescaped text of all loss spans, concatenated."""
    texts = with_text_slicer(
        formatted,
        lambda slice_text: F.transform(
            loss_spans, lambda s: unescape(slice_text(s.start, s.end))
        ),
    )
    return F.array_join(texts, "")


def escape(text: Column) -> Column:
    """Insert a backslash after the ``<`` of every marker to prevent turn injection."""
    return F.regexp_replace(text, f"<{MARKER_LOOKAHEAD}", r"<\\")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"<\\{MARKER_LOOKAHEAD}", "<")
