"""Tests for chat formatting. All conversation turns are synthetic."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from cowatch.llm import chat
from tests.llm.support import PYTHON_PLAN_MARKERS, add_conflicting_columns
from tests.support import make_df, get_physical_plan, rows

EVENTS_SCHEMA = "conv_id long, turn long, message_id int, seq int, kind string, role string, text string"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def formatted(spark, turns, **options):
    events = chat.turns_to_events(
        add_conflicting_columns(make_df(spark, TURNS_SCHEMA, turns), "seq", "kind")
    )
    return chat.render_conversations(
        chat.compact_events(
            add_conflicting_columns(events, "part", "event", "log"), **options
        )
    )


def collect_conversations(parts):
    """Return each conversation's parsed turns and the text covered by its loss spans."""
    turns = defaultdict(list)
    loss_texts = defaultdict(str)
    ordered_parts = parts.orderBy(F.asc_nulls_last("part")).select(
        "conv_id",
        chat.parse_turns(F.col("formatted")),
        chat.extract_loss_text(F.col("formatted"), F.col("loss_spans")),
    )
    for conv_id, parsed_turns, loss_text in ordered_parts.collect():
        turns[conv_id] += map(tuple, parsed_turns)
        loss_texts[conv_id] += loss_text
    return turns, loss_texts


def test_compacting_shuffled_log_matches_sequential_replay(spark):
    rng, events, texts = random.Random(10), [], {}
    for seq in range(1500):
        key = (rng.randrange(8), rng.randrange(20))
        kind, text = rng.choices(chat.EVENT_KINDS, [1, 1, 1, 6, 1])[0], f"<{seq}>"
        events += [(*key, 0, seq, kind, "assistant", text)] * rng.randint(1, 2)
        if kind == "delete":
            texts[key] = None
        elif kind != "delta":
            texts[key] = text
        elif texts.setdefault(key, "") is not None:
            texts[key] += text
    rng.shuffle(events)
    messages = chat.compact_events(
        make_df(spark, EVENTS_SCHEMA, events), turns_per_part=3
    )
    expected = sorted((*key, text) for key, text in texts.items() if text is not None)
    assert rows(messages, "conv_id", "turn", "text") == expected


def test_compaction_handles_edge_case_events(spark):
    events = [
        (1, 0, 0, 1, "delta", None, "b"),
        (1, 0, 0, 1, "edit", None, "a"),
        (1, 0, 0, None, "message", "user", "draft"),
        (1, 0, 0, 2, "delta", None, None),
        (1, 0, 0, 3, "typing", "other", "x"),
        (1, 0, 0, 4, None, "other", "x"),
        (None, None, None, None, "delta", None, "orphan"),
    ]
    assert rows(chat.compact_events(make_df(spark, EVENTS_SCHEMA, events))) == [
        (None, None, None, "", "orphan"),
        (1, 0, 0, "user", "ab"),
    ]


def test_renders_chat_template_and_loss_spans(spark):
    turns = [(1, 1, "assistant", "😀</turn>"), (1, 0, "user", "a < b")]
    assert rows(formatted(spark, turns), "formatted", "loss_spans") == [
        (
            "<turn>user<says>a < b</turn>\n<turn>assistant<says>😀<\\/turn></turn>\n",
            [(50, 59)],
        )
    ]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    fragments = ["<turn>", "<says>", "</turn>", "<", "\\", "/turn>", "says>"]
    fragments += ["\n", "$1", "\ufeff", "😀"]
    rng = random.Random(11)
    expected = defaultdict(list)

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    for _ in range(800):
        expected[rng.randrange(30)].append(
            (
                rng.choice(["assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
        )
    values = [
        (c, n, *turn) for c, turns in expected.items() for n, turn in enumerate(turns)
    ]
    turns, loss_texts = collect_conversations(
        formatted(spark, values, turns_per_part=8)
    )
    assert turns == expected
    assert loss_texts == {
        conv_id: "".join(text for role, text in turns if role == "assistant")
        for conv_id, turns in expected.items()
    }


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "<" + "\\" * 500_000
    values = [(1, None, "user", "last"), (1, 0, "user", "b"), (1, 0, "user", "a")]
    values += [
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (None, 0, "assistant", long_text),
    ]
    turns, loss_texts = collect_conversations(formatted(spark, values))
    assert turns[1] == [
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        ("user", "last"),
    ]
    assert loss_texts == {1: "", None: long_text}
    assert formatted(spark, []).collect() == []


def test_long_conversation_is_split_into_bounded_parts(spark):
    parts = formatted(spark, [(1, turn, "assistant", "ok") for turn in range(5000)])
    sizes = [size for (size,) in rows(parts, F.size("loss_spans"))]
    assert (sum(sizes), max(sizes)) == (5000, chat.TURNS_PER_PART)


def test_formats_table_with_one_shuffle_and_no_python_udfs(spark, medium_data):
    turns_df = spark.read.parquet(f"{medium_data}/conversations.parquet")
    parts = chat.render_conversations(
        chat.compact_events(chat.turns_to_events(turns_df))
    )
    assert get_physical_plan(parts).count("Exchange") == 1
    assert not any(marker in get_physical_plan(parts) for marker in PYTHON_PLAN_MARKERS)
    turns, _ = collect_conversations(parts)
    actual = [(conv_id, *turn) for conv_id in sorted(turns) for turn in turns[conv_id]]
    assert actual == [
        (conv_id, role, text) for conv_id, _, role, text in rows(turns_df)
    ]
