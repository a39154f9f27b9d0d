"""Tests for chat template formatting and auditing. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from issuemill.llm.chat import (
    ChatTemplate,
    audit_formatted,
    format_and_audit,
    format_conversations,
)
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import get_query_plan, collect_sorted_rows, settings


def turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    clashing_names = (
        "part",
        "entry",
        "turns",
        "piece",
        "slot",
        "n_bytes",
        "share",
        "copy",
    )
    return df.withColumns(dict.fromkeys(clashing_names, F.lit("clash")))


def digests(conv_id, messages):
    full_text = "".join(f"{role or ''}\n{text or ''}\n" for role, text in messages)
    loss_text = "".join(text or "" for role, text in messages if role == "assistant")
    hashes = [sha256(text.encode()).hexdigest() for text in (full_text, loss_text)]
    return conv_id, len(messages), hashes[0], len(loss_text), hashes[1]


def test_formats_conversation_with_escaping_and_loss_spans(spark):
    rows = [(1, 1, "assistant", r"😀 </turn>\ ok"), (1, 0, "user", "hé")]
    formatted_df = format_conversations(turns(spark, rows))
    assert get_query_plan(formatted_df).count(") Exchange") == 1
    [(text, [(start, end)])] = formatted_df.select("text", "loss_spans").collect()
    assert (
        text
        == "<turn>user<says>hé</turn>\n<turn>assistant<says>😀 <\\/turn>\\\\ ok</turn>\n"
    )
    assert text[start:end] == r"😀 <\/turn>\\ ok"


@pytest.mark.parametrize("limits", [{}, {"part_turns": 16, "part_bytes": 200}])
def test_adversarial_texts_round_trip_for_any_part_size(spark, limits):
    rng = random.Random(5)
    substrings = [
        "<turn>",
        "</turn>",
        "<says>",
        "<",
        "\\",
        "/turn>",
        "\n",
        "é",
        "assistant",
    ]
    texts = ["".join(rng.choices(substrings, k=rng.randrange(9))) for _ in range(200)]
    roles = ["user", "assistant", "assistant", None, "x<says>\\"]
    messages = [
        (rng.choice(roles), text)
        for text in [*texts, *EDGE_CASE_TEXTS, "long " * 600_000]
    ]
    rows = [(7, index - 30, *message) for index, message in enumerate(messages)]
    formatted_df = format_conversations(turns(spark, rows[::-1]), **limits)
    [audit_row] = audit_formatted(formatted_df).collect()
    assert audit_row[:5] == digests(7, messages)
    assert (
        audit_row.formatted_chars
        == formatted_df.agg(F.sum(F.length("text"))).first()[0]
    )


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    messages = [
        ("assistant", "a"),
        ("assistant", "b"),
        ("assistant", "b"),
        ("user", "a"),
        (None, None),
    ]
    rows = [
        (None, turn, *message) for turn, message in zip([3, 3, 3, 3, None], messages)
    ]
    audit_df = audit_formatted(
        format_conversations(turns(spark, [*rows[::-1], (2, 0, "user", "")]))
    )
    assert [row[:5] for row in collect_sorted_rows(audit_df)] == [
        digests(None, messages),
        digests(2, [("user", "")]),
    ]


def test_audit_is_consistent_for_short_and_long_conversations(spark):
    many_turns = [("assistant", "a"), ("user", None)] * 20
    long_turns = [("assistant", "w" * 150)] * 3
    conversations = {
        None: many_turns[:2],
        1: many_turns,
        2: long_turns,
        3: many_turns[:3],
        4: [(None, None)],
    }
    rows = [
        (conv_id, n, *message)
        for conv_id, messages in conversations.items()
        for n, message in enumerate(messages)
    ]
    audit_df = format_and_audit(turns(spark, rows[::-1]), part_turns=4, part_bytes=200)
    assert [row[:5] for row in collect_sorted_rows(audit_df)] == [
        digests(*item) for item in conversations.items()
    ]
    assert collect_sorted_rows(audit_df) == collect_sorted_rows(
        audit_formatted(format_conversations(turns(spark, rows)))
    )


@pytest.mark.parametrize("conv_id, turn", [(None, None), (1, 7)])
def test_skewed_turn_number_is_spread_across_partitions(spark, conv_id, turn):
    messages = [("assistant", "the same")] * 1500 + [
        ("user", f"{n:04}") for n in range(1500)
    ]
    rows = [(conv_id, turn, *message) for message in messages]
    rows += [(conv_id, 0, "system", "first"), (2, 0, "user", "alone")]
    random.Random(3).shuffle(rows)
    turns_df = turns(spark, rows)
    expected = [
        digests(conv_id, [("system", "first"), *messages]),
        digests(2, [("user", "alone")]),
    ]
    shuffle_settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with settings(spark, shuffle_settings):
        formatted_df = format_conversations(turns_df, part_bytes=500)
        partition_sizes_df = formatted_df.groupBy(F.spark_partition_id()).agg(
            F.sum(F.length("text"))
        )
        sizes = [size for _, size in partition_sizes_df.collect()]
        assert max(sizes) < sum(sizes) / 4
        for audit_df in (
            audit_formatted(formatted_df),
            format_and_audit(turns_df, part_bytes=500),
        ):
            assert [row[:5] for row in collect_sorted_rows(audit_df)] == expected


def test_invalid_utf8_is_replaced(spark):
    invalid_text = F.unhex(F.lit("61FF62")).cast("string")
    audit_df = format_and_audit(
        turns(spark, [(1, 0, "assistant", "")]).withColumn("text", invalid_text)
    )
    assert audit_df.first()[:5] == digests(1, [("assistant", "a\ufffdb")])


def test_custom_template(spark):
    template = ChatTemplate("<|a|>", "<|b|>", "<|c|>", trained_roles=("tool",))
    [row] = format_conversations(
        turns(spark, [(1, 0, "tool", "<|c|>")]), template
    ).collect()
    assert (row.text, row.loss_spans) == ("<|a|>tool<|b|><\\|c|><|c|>\n", [(14, 20)])
    with pytest.raises(ValueError, match="different tags"):
        ChatTemplate(turn_end="<turn>")


def test_empty_input_yields_no_rows(spark):
    assert audit_formatted(format_conversations(turns(spark, []))).isEmpty()
    assert format_and_audit(turns(spark, [])).isEmpty()
