"""Conversations in reply order, rebuilt from what messages quote.

Lines that start with ``>`` are quoted, one level per mark.  Runs of lines of one
level are passages.  Quoted passages, their paragraphs and their lines are looked
up by hash, white space and case aside, among those that other messages of the same
conversation wrote themselves, so a quote may hold any part of a message, be wrapped
anew or be answered in between.  The lowest quoted level that leads to an earlier
message names the message replied to; following replies to their start gives
threads.  The text that is passed on holds no quotes.

Defined results: of several earlier messages the one that shares most with the quotes
of that level counts, in words of passages, paragraphs and lines, and of equals the earliest.
A message that quotes nothing known, or only later messages, starts a thread.
A null text counts as empty.  Only rows equal in all columns are one message:
different ones that share a turn all stay, told apart by a hash of role and text.
A message without a conversation or turn has no place in the order and is a
thread of its own.
"""

from __future__ import annotations

import re

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import checkpoint_dir

MARKS = re.compile(r"[ \t]*((?:>[ \t]?)+)")
BLANK_LINES = re.compile(r"\n(?:[ \t\r]*\n)+")
MESSAGE = ["conv_id", "at"]


def passages(text: str) -> list[tuple[int, str]]:
    """Runs of lines of equal quote level, without their marks."""
    found: list[tuple[int, list[str]]] = []
    for line in text.split("\n"):
        marks = MARKS.match(line)
        level = marks[1].count(">") if marks else 0
        if not found or found[-1][0] != level:
            found.append((level, []))
        found[-1][1].append(line[marks.end() :] if marks else line)
    return [(level, "\n".join(lines)) for level, lines in found]


def passage_hash(text: str) -> str | None:
    """Hash of a passage, white space and case aside; None for one without words."""
    words = text.lower().split()
    return xxhash.xxh3_128_hexdigest(" ".join(words).encode("utf-8", "surrogatepass")) if words else None


def parts(passage: str) -> set[str]:
    """The passage, its paragraphs and its lines."""
    return {passage, *BLANK_LINES.split(passage), *passage.split("\n")}


def _parse(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        found = passages(text if text is not None else "")
        own = "\n".join(t.strip("\n") for level, t in found if level == 0).strip("\n")
        words = {(level, h): len(p.split()) for level, t in found for p in parts(t) if (h := passage_hash(p))}
        rows.append((own, [{"level": level, "hash": h, "words": n} for (level, h), n in words.items()]))
    return pd.DataFrame(rows, columns=["text", "parts"])


def _replies(messages: DataFrame) -> DataFrame:
    """(conv_id, at, reply_to) of every message that quotes an earlier one."""
    found = messages.where("at.turn is not null").select(*MESSAGE, F.inline("parts"))
    wrote = found.where("level = 0").select("conv_id", "hash", F.col("at").alias("reply_to"))
    quoted = found.where("level > 0").join(wrote, ["conv_id", "hash"]).where("reply_to.turn < at.turn")
    shared = quoted.groupBy(*MESSAGE, "level", "reply_to").agg(F.sum("words").alias("words"))
    best = F.min(F.struct("level", (-F.col("words")).alias("most"), "reply_to")).alias("best")
    return shared.groupBy(*MESSAGE).agg(best).select(*MESSAGE, "best.reply_to")


def _message_hash() -> Column:
    """Tells messages of one turn apart, null from empty too."""
    return F.md5(F.concat_ws("/", *[F.coalesce(F.md5(c), F.lit("-")) for c in ("role", "text")]))


def threads(messages: DataFrame) -> DataFrame:
    """Messages without quotes, with their place in the conversation.

    ``messages`` needs conv_id, turn, role and text.  Returns these columns, the
    turn replied to (null at a thread's start), the turn that started the thread,
    the number of replies from there, and the text under its role's header.  As a
    turn can hold several messages, ``message``, ``reply_to_message`` and
    ``thread_message`` say which one of each turn is meant.  Sorted by conv_id,
    thread and turn, every message comes after the one it replies to.

    Each round doubles how far replies have been followed; messages that have
    reached their thread's start take no part in later rounds.
    """
    checkpoint_dir(messages.sparkSession)
    parsed = (
        messages.select("conv_id", "turn", "role", "text")
        .distinct()
        .select(
            "conv_id",
            F.struct("turn", _message_hash().alias("message")).alias("at"),
            "role",
            F.pandas_udf(_parse, "text string, parts array<struct<level int, hash string, words int>>")("text").alias("parsed"),
        )
        .select(*MESSAGE, "role", "parsed.*")
        .checkpoint()
    )
    under_way = (
        _replies(parsed)
        .select(*MESSAGE, "reply_to", F.col("reply_to").alias("thread"), F.lit(1).alias("depth"), F.lit(False).alias("arrived"))
        .checkpoint()
    )
    arrived = under_way.where("arrived")
    while not under_way.isEmpty():
        onward = arrived.union(under_way).select(
            "conv_id",
            F.col("at").alias("thread"),
            F.col("thread").alias("further"),
            F.col("depth").alias("more"),
            F.col("arrived").alias("ends"),
        )
        moved = (
            under_way.join(onward, ["conv_id", "thread"], "left")
            .select(
                *MESSAGE,
                "reply_to",
                F.coalesce("further", "thread").alias("thread"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.coalesce("ends", F.lit(True)).alias("arrived"),
            )
            .checkpoint()
        )
        arrived, under_way = arrived.union(moved.where("arrived")), moved.where("not arrived")
    header = F.concat(F.lit("<|"), F.coalesce("role", F.lit("unknown")), F.lit("|>\n"))
    start = F.coalesce("thread", "at")
    return parsed.join(arrived, MESSAGE, "left").select(
        "conv_id",
        "at.turn",
        "at.message",
        "role",
        F.col("reply_to.turn").alias("reply_to"),
        F.col("reply_to.message").alias("reply_to_message"),
        start["turn"].alias("thread"),
        start["message"].alias("thread_message"),
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "text",
        F.concat(header, "text").alias("formatted"),
    )
