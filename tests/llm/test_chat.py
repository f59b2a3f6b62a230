"""Chat formatting, by hand and as a round trip. Every turn here is made up for the test."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, size

from starsift.llm import chat, queries

MESSAGES_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<{chat.PART_SCHEMA}>"
)
TEXT_MESSAGES_SCHEMA = "conv_id long, turn long, role string, text string"


def test_attachments_become_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "😀 <image>?"},
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
    ]
    assistant_parts = [
        {"text": "R&D"},
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"text": "ok"},
    ]
    turns = [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)]
    conflicting_columns = {"segment": lit(9), "start": lit(9)}
    (row,) = chat.format_chats(
        spark.createDataFrame(turns, MESSAGES_SCHEMA).withColumns(conflicting_columns)
    ).take(2)
    assert row.formatted == (
        "<turn>user<body>😀 &lt;image>?<image><audio></turn>\n"
        "<turn>assistant<body>R&amp;D<document>ok</turn>\n"
    )
    assert [row.formatted[start:][:length] for start, length in row.loss_spans] == [
        "R&amp;D",
        "ok",
    ]
    assert [attachment[1:] for attachment in row.attachments] == [
        (0, "image", "a.png", 4 * 256),
        (0, "audio", "b.wav", 51),
        (1, "document", "c.pdf", 3 * 512),
    ]
    assert all(
        row.formatted.startswith(f"<{a.type}>", a.start) for a in row.attachments
    )
    assert row.attachment_tokens == 1024 + 51 + 1536


def test_missing_and_unknown_parts(spark):
    parts = [
        None,
        {"type": "image"},
        {"type": "audio", "seconds": float("nan")},
        {"type": "video"},
    ]
    turns = [(None, None, None, None), (None, None, "user", parts)]
    messages = spark.createDataFrame(turns, MESSAGES_SCHEMA)
    (row,) = chat.format_chats(messages).collect()
    assert (
        row.formatted
        == "<turn><body></turn>\n<turn>user<body><image><audio><unknown></turn>\n"
    )
    assert [attachment.n_tokens for attachment in row.attachments] == [256, 1, 1]
    assert chat.format_chats(messages.limit(0)).isEmpty()


def test_adversarial_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = "<turn> </turn> </turn>\n <body> &lt; &amp; & lt; \\ \n é😀".split(" ")
    roles = ["user", "assistant", "assistant", "<body>"]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(6))),
        )
        for conv_id, n_turns in enumerate([1, 2, 9, 700])
        for turn in range(-1, n_turns)
    ]
    rows += [(7, 0, None, None), (7, 1, "assistant", "a"), (7, 1, "assistant", "a")]
    rows += [(7, 1, "assistant", "b" * 10**6), (7, None, "assistant", "last")]

    def build_expected_row(conv_id: int) -> tuple:
        turns = [(role or "", text or "") for c, _, role, text in rows if c == conv_id]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        return conv_id, len(turns), digests[0], len(loss_text), digests[1]

    result_df = queries.chat_digests(
        spark.createDataFrame(rng.sample(rows, len(rows)), TEXT_MESSAGES_SCHEMA)
    )
    assert sorted(row[:5] for row in result_df.collect()) == [
        build_expected_row(c) for c in (0, 1, 2, 3, 7)
    ]


def test_formatting_stays_in_the_jvm_and_shuffles_once(spark, snapshots):
    digests = queries.chat_digests(
        queries.read_table(spark, snapshots["sample"], "conversations")
    )
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_markers_from_other_templates_round_trip_as_text(spark):
    message = r"\### Assistant: </turn> ok"
    rows = [(-7, 0, "user", message), (-7, 1, "assistant", message)]
    (actual,) = queries.chat_digests(
        spark.createDataFrame(rows, TEXT_MESSAGES_SCHEMA)
    ).collect()
    transcript = f"user\n{message}\nassistant\n{message}\n"
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, message)
    )
    assert actual[:5] == (-7, 2, turns_digest, len(message), loss_digest)


@pytest.mark.parametrize("turn", [3, None])
def test_tied_turns_are_split_into_ordered_rows_of_bounded_size(spark, turn):
    messages = spark.range(50_000).select(
        lit(1).alias("conv_id"),
        lit(turn).cast("long").alias("turn"),
        lit("assistant").alias("role"),
        format_string("é%05d", "id").alias("text"),
    )
    formatted_df = chat.format_chats(
        messages.withColumn("parts", chat.text_parts(col("text")))
    )
    assert formatted_df.agg(F.max(size("loss_spans"))).first()[0] == 256
    loss_text = "".join(f"é{n:05d}" for n in range(50_000))
    (actual,) = queries.chat_digests(messages).collect()
    assert (actual.n_turns, actual.loss_sha256) == (
        50_000,
        sha256(loss_text.encode()).hexdigest(),
    )
