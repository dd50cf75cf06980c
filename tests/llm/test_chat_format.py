"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql.functions import col, lit

from dockwind.llm.chat_format import (
    compute_chat_digests,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from tests.builders import create_df
from tests.compare import sort_nulls_first, collect_dicts, collect_sorted_tuples
from tests.llm.corpora import uses_python_udf

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_adjacent_same_role_turns_and_limits_loss_spans_to_assistant(spark):
    rows = [
        (1, 3, "assistant", "b<|im_end|>"),
        (1, 0, "system", "😀"),
        (1, 2, "assistant", "a"),
        (1, 1, "user", r"C:\tmp"),
    ]
    turns_df = create_df(spark, SCHEMA, rows).withColumns(
        {"part": lit(9), "turns": lit("mine")}
    )
    [row] = collect_dicts(format_chats(turns_df))
    assert row["text"] == (
        "<|im_start|>system\n😀<|im_end|>\n<|im_start|>user\nC:\\tmp<|im_end|>\n"
        "<|im_start|>assistant\na<|im_sep|>b<\\|im_end|><|im_end|>\n"
    )
    loss_texts = [
        row["text"][span["start"] :][: span["length"]] for span in row["loss_spans"]
    ]
    assert (row["part"], loss_texts) == (0, ["a", "b<\\|im_end|>"])
    assert not uses_python_udf(compute_chat_digests(turns_df))


def test_adversarial_roles_and_texts_round_trip(spark):
    rng = random.Random(4)
    fragments = [
        "<|im_start|>",
        "<|im_end|>\n",
        "<|im_sep|>",
        *"<|\\\n$é😀% ",
        "assistant",
    ]
    roles = ["user", "assistant", "assistant", "", "a\nb", "<|im_end|>\n", "50% +"]
    rows = [
        (
            conv_id,
            turn,
            rng.choice(roles),
            "".join(rng.choices(fragments, k=rng.randrange(7))),
        )
        for conv_id in range(300)
        for turn in range(rng.randrange(1, 8))
    ]
    parsed_df = format_chats(
        create_df(spark, SCHEMA, rng.sample(rows, len(rows)))
    ).select(
        "conv_id",
        parse_turns(col("text")).alias("turns"),
        extract_loss_texts(col("text"), col("loss_spans")).alias("masked"),
    )
    actual = collect_dicts(parsed_df)
    assert len(actual) == 300
    for row in actual:
        expected = [
            (role, text) for conv_id, _, role, text in rows if conv_id == row["conv_id"]
        ]
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == expected
        assert row["masked"] == [text for role, text in expected if role == "assistant"]


def test_digests_match_source_rows_for_malformed_and_long_conversations(spark):
    rows = [
        *(
            (1, turn, "assistant" if turn % 3 else "user", f"say {turn}")
            for turn in range(3000)
        ),
        (2, 0, "user", "tied"),
        (2, 0, "assistant", "twice"),
        (2, 0, "assistant", "twice"),
        (2, None, None, "no turn"),
        (2, -1, "assistant", None),
        (3, 0, "assistant", "long " * 400_000),
        (None, 0, "user", "no id"),
        (None, 900, "assistant", "nor here"),
    ]
    conversations = defaultdict(list)
    for conv_id, _, role, text in sort_nulls_first(rows):
        conversations[conv_id].append((role or "", text or ""))
    expected = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )

    turns_df = create_df(spark, SCHEMA, rows)
    assert (
        collect_sorted_tuples(compute_chat_digests(turns_df).drop("formatted_chars"))
        == expected
    )
    assert format_chats(turns_df).filter("conv_id = 1").count() == 12


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(compute_chat_digests(create_df(spark, SCHEMA, []))) == []
