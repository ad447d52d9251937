"""Chat texts read back exactly. All conversations are made up for the tests."""

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from matchframe.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def read_back(spark, turns):
    df = spark.createDataFrame([(*turn, "clash") for turn in turns], SCHEMA)
    formatted = chat.format_conversations(df)
    read = formatted.select("conv_id", chat.read_turns(formatted["formatted"]).alias("turns"),
                            chat.read_loss_text(formatted["segments"]).alias("loss"), "formatted").collect()
    return {row["conv_id"]: row for row in read}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "<|role|>", ""]),
                          st.text(st.sampled_from("<|>\\\n role$1end/"), max_size=12)), min_size=20, max_size=60))
def test_round_trip(spark, turns):
    rows = [(i % 5, i, role, text) for i, (role, text) in enumerate(turns)]
    for conv_id, row in read_back(spark, rows).items():
        mine = [(role, text) for conv, _, role, text in rows if conv == conv_id]
        assert [tuple(turn) for turn in row["turns"]] == mine
        assert row["loss"] == "".join(text for role, text in mine if role == "assistant")


def test_template(spark):
    row = read_back(spark, [(1, 2, "assistant", "Hi"), (1, 1, "user", "a <|end|>"), (1, 3, "assistant", None)])[1]
    assert row["formatted"] == ("<|role|>user<|text|>a <\\|end|><|end|>\n"
                                "<|role|>assistant<|text|>Hi<|next|><|end|>\n")
    assert [tuple(turn) for turn in row["turns"]] == [("user", "a <|end|>"), ("assistant", "Hi"), ("assistant", "")]


def test_nulls_ties_and_empty_table(spark):
    rows = read_back(spark, [(None, 1, "user", "x"), (None, 1, "user", "x"), (2, None, None, "y"), (2, None, "assistant", None)])
    assert [tuple(turn) for turn in rows[None]["turns"]] == [("user", "x")] * 2
    assert [tuple(turn) for turn in rows[2]["turns"]] == [("", "y"), ("assistant", "")]
    assert read_back(spark, []) == {}


def test_digests(spark, odd_dir):
    turns = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    by_conversation = {}
    for row in turns.collect():
        by_conversation.setdefault(row["conv_id"], []).append(
            ((row["turn"] is not None, row["turn"] or 0), row["role"] or "", row["text"] or ""))
    got = {row["conv_id"]: row for row in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    assert got.keys() == by_conversation.keys()
    for conv_id, mine in by_conversation.items():
        mine.sort()
        loss = "".join(text for _, role, text in mine if role == "assistant")
        assert got[conv_id]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in mine).encode()).hexdigest()
        assert (got[conv_id]["n_turns"], got[conv_id]["loss_chars"]) == (len(mine), len(loss))
        assert got[conv_id]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
