"""Chat formatting for supervised fine-tuning.

A conversation becomes one training text made of marked turns:

    <|role|>user<|text|>Hello<|end|>
    <|role|>assistant<|text|>Hi<|next|>How can I help?<|end|>

Adjacent turns of one role share a block and are parted by ``<|next|>``. Inside
roles and texts, ``<|`` gets a backslash (``<\\|``), and one more where there are
some already, so that a text can never open or close a turn and the original
comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.words import whole_text

ROLE, TEXT, NEXT, END = "<|role|>", "<|text|>", "<|next|>", "<|end|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id, turn, role, text``.

    Returns ``conv_id``, ``segments`` (array of ``text`` and ``in_loss``: the
    pieces of the training text, and whether a model is trained on them) and
    ``formatted``, the pieces joined. Only assistant texts are in the loss,
    never their markers.

    Turns are ordered by ``turn`` (null first), then role and text, so ties and
    repeated rows have one order and all stay. Null roles and texts are empty.
    Turns with a null ``conv_id`` form one conversation. Other columns are
    ignored. A conversation is one value and so has to fit in one task.
    """
    turn = F.struct("turn", whole_text(F.col("role")).alias("role"), whole_text(F.col("text")).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def pieces(turn: Column, i: Column) -> Column:
        follows = (i > 0) & (F.get("turns", i - 1)["role"] == turn["role"])
        followed = F.coalesce(F.get("turns", i + 1)["role"] == turn["role"], F.lit(False))
        head = F.when(follows, NEXT).otherwise(F.concat(F.lit(ROLE), escape(turn["role"]), F.lit(TEXT)))
        tail = F.when(followed, "").otherwise(END + "\n")
        return F.array(*[F.struct(text.alias("text"), trained.alias("in_loss")) for text, trained in (
            (head, F.lit(False)), (escape(turn["text"]), turn["role"] == TRAINED_ROLE), (tail, F.lit(False)))])

    segments = F.flatten(F.transform("turns", pieces)).alias("segments")
    return collected.select("conv_id", segments).withColumn(
        "formatted", F.array_join(F.transform("segments", lambda piece: piece["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns (array of ``role`` and ``text``) of a training text."""
    blocks = F.slice(F.split(formatted, r"<\|role\|>", -1), 2, 1 << 30)

    def turns(block: Column) -> Column:
        parts = F.split(F.regexp_replace(block, r"<\|end\|>\n$", ""), r"<\|text\|>", -1)
        return F.transform(F.split(parts[1], r"<\|next\|>", -1), lambda text: F.struct(
            unescape(parts[0]).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss_text(segments: Column) -> Column:
    """All text that is in the loss, as it was before escaping."""
    trained = F.filter(segments, lambda piece: piece["in_loss"])
    return F.array_join(F.transform(trained, lambda piece: unescape(piece["text"])), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, counts and hashes of what can be read back from its
    training text: a check of the format that moves no text."""
    read = formatted.select("conv_id", read_turns(F.col("formatted")).alias("turns"),
                            read_loss_text(F.col("segments")).alias("loss"),
                            F.char_length("formatted").cast("long").alias("formatted_chars"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
