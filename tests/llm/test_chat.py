"""Tests for chat formatting. All conversations in this file are synthetic."""

import hashlib
import random

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from citygrain.llm import jobs
from citygrain.llm.chat import (
    ChatTemplate,
    events_from_turns,
    format_conversations,
    digest_formatted_conversations,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import data_dir, make_df, physical_plan

EVENT_SCHEMA = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
TEMPLATE = ChatTemplate()
CONTROL_TOKENS = [TEMPLATE.start, TEMPLATE.separator, TEMPLATE.end, *TEMPLATE.reserved]
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from(
        [
            *CONTROL_TOKENS,
            *(token[1:] for token in CONTROL_TOKENS),
            "<",
            "[",
            "\\",
            "\n",
            "😀",
        ]
    )
).map("".join)


def collect_transcripts(parts_df) -> dict:
    transcripts = {}
    for row in parts_df.orderBy("part").collect():
        transcripts.setdefault(row.conv_id, []).extend(TEMPLATE.parse(row.text))
    return transcripts


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS),
        max_size=4,
    )
)
def test_messages_round_trip_without_control_token_injection(messages):
    text, spans = TEMPLATE.render(messages)
    assert list(TEMPLATE.parse(text)) == messages
    assert [text.count(token) for token in CONTROL_TOKENS] == [len(messages)] * 3 + [
        0
    ] * 5
    assistant_texts = [content for role, content in messages if role == "assistant"]
    assert [
        TEMPLATE.unescape(text[start:end]) for start, end in spans
    ] == assistant_texts


def test_plain_text_is_not_escaped_and_ambiguous_templates_are_rejected():
    assert TEMPLATE.escape(r"C:\new <b> [1] \[x\]") == r"C:\new <b> [1] \[x\]"
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(reserved=("<<SYS>>",))


def test_deltas_edits_and_regenerations_are_applied_in_sequence_order(spark):
    events = [
        (0, "message", "user", "What is 2+3?"),
        (1, "message", "assistant", None),
        (1, "delta", None, "It is "),
        (1, "delta", None, "5."),
        (0, "edit", None, "What is 2+2?"),
        (2, "message", "user", "Oops"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Fo"),
        (2, "delete", None, None),
        (1, "typing", None, "ignored"),
        (1, "delta", None, "ur."),
        (3, "delta", "user", "lost its opening"),
    ]
    rows = [(7, turn, seq, *event) for seq, (turn, *event) in enumerate(events)]
    rows += [(8, 0, 0, "message", "user", "gone"), (8, 0, 1, "delete", None, None)]
    random.Random(18).shuffle(rows)
    parts_df = format_conversations(
        with_conflicting_columns(make_df(spark, rows, EVENT_SCHEMA))
    )
    assert physical_plan(parts_df).count("REPARTITION_BY_COL") == 1
    assert collect_transcripts(parts_df) == {
        7: [
            ("user", "What is 2+2?"),
            ("assistant", "Four."),
            ("user", "lost its opening"),
        ]
    }
    (part,) = parts_df.collect()
    assert (
        part.n_turns,
        [part.text[start:end] for start, end in part.loss_spans],
    ) == (3, ["Four."])


def test_random_logs_with_duplicate_events_match_sequential_replay(spark):
    rng, rows, expected = random.Random(24), [], {}
    for conv_id in range(150):
        turns = {}
        for seq in range(rng.randrange(30)):
            kind = rng.choice(
                ["message", "delta"] * 5 + ["edit", "regenerate", "delete"]
            )
            turn, role, text = (
                rng.randrange(7),
                rng.choice(["user", "assistant"]),
                f"{seq};",
            )
            rows += [(conv_id, turn, seq, kind, role, text)] * rng.randint(1, 3)
            if kind == "message" or turn not in turns:
                turns.setdefault(turn, []).append(
                    {"role": role, "text": "", "shown": True}
                )
            if kind != "delta":
                turns[turn][-1] |= {"text": "", "shown": kind != "delete"}
            turns[turn][-1]["text"] += text
            if kind in ("edit", "regenerate"):
                for stale_message in (m for t in turns if t > turn for m in turns[t]):
                    stale_message["shown"] = False
        if visible := [
            (m["role"], m["text"])
            for t in sorted(turns)
            for m in turns[t]
            if m["shown"]
        ]:
            expected[conv_id] = visible
    rng.shuffle(rows)
    for turns_per_part in (2, 256):
        parts_df = format_conversations(
            make_df(spark, rows, EVENT_SCHEMA), turns_per_part=turns_per_part
        )
        assert collect_transcripts(parts_df) == expected


def test_job_transcripts_match_source_table(spark):
    table = (
        pq.read_table(f"{data_dir('sf0.01')}/conversations.parquet")
        .sort_by("turn")
        .to_pandas()
    )
    digests_df = digest_formatted_conversations(
        jobs.chat_transcripts(spark, data_dir("sf0.01"))
    ).orderBy("conv_id")
    for row, (conv_id, turns) in zip(
        digests_df.collect(), table.groupby("conv_id"), strict=True
    ):
        transcript = "".join(turns.role + "\n" + turns.text + "\n")
        assistant_text = "".join(turns.text[turns.role == "assistant"])
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        assert row[:5] == (
            conv_id,
            len(turns),
            hashes[0],
            len(assistant_text),
            hashes[1],
        )


def test_long_conversation_is_split_into_parts(spark):
    messages = [(("user", "assistant")[n % 2], str(n)) for n in range(1_000)]
    rows = [(1, n - 300, 0, "message", *message) for n, message in enumerate(messages)]
    parts_df = format_conversations(
        make_df(spark, rows, EVENT_SCHEMA), turns_per_part=100
    )
    assert collect_transcripts(parts_df) == {1: messages} and parts_df.count() == 10


def test_handles_nulls_duplicates_long_text_and_empty_input(spark):
    long_text = "é" * 1_500_000
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), *[(1, 0, "user", "a")] * 2]
    rows += [(1, 1, None, None), (None, 0, "assistant", long_text)]
    turns_df = make_df(
        spark, rows, "conv_id bigint, turn int, role string, text string"
    )
    assert collect_transcripts(format_conversations(events_from_turns(turns_df))) == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        None: [("assistant", long_text)],
    }
    assert format_conversations(make_df(spark, [], EVENT_SCHEMA)).collect() == []
