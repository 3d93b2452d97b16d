"""Conversations rebuilt from messages that quote each other.

Lines marked with ``>`` are quotes, each mark one level deeper. A quoted
passage without its first mark is what an earlier message said, so equal
digests of normalised passages link a reply to its original. Linked messages
form a conversation, ordered as they were sent and freed of quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statemint.llm.words import text_slices
from statemint.operators.numbering import number_rows

# Parts of a passage that can match, the most telling first: all of it with its own quotes, what it
# says itself, one paragraph of that.
WHOLE, OWN, PARAGRAPH = 0, 1, 2
# Spans of sending time into which one often repeated passage is split: so many at least, and one for so many messages.
TIME_BLOCKS = 1024
BLOCK_MESSAGES = 4096

_MARK = re.compile(r"\s*>\s?")
_INTRODUCTION = re.compile(r"\s*(?:on\b.*\bwrote:|-+\s*original message\s*-+)\s*", re.IGNORECASE)
_BETWEEN_WORDS = re.compile(r"[\W_]+")


def _digest(lines: list[str]) -> str | None:
    words = _BETWEEN_WORDS.sub(" ", "\n".join(lines)).strip().lower()
    return blake2b(words.encode(), digest_size=16).hexdigest() if words else None


def quote_level(line: str) -> int:
    """How many quote marks a line begins with."""
    level, at = 0, 0
    while mark := _MARK.match(line, at):
        level, at = level + 1, mark.end()
    return level


def said(lines: list[str]) -> list[str]:
    """The lines that are neither quoted nor introduce a quote."""
    return [x for x in lines if not _MARK.match(x) and not _INTRODUCTION.fullmatch(x)]


def passages(lines: list[str]) -> list[tuple[int, str]]:
    """(part, digest) of everything in a message that a reply may quote."""
    own = said(lines)
    paragraphs = [list(p) for filled, p in groupby(own, lambda x: bool(x.strip())) if filled]
    unquoted = [x for x in lines if not _INTRODUCTION.fullmatch(_MARK.sub("", x))]
    parts = [(WHOLE, _digest(unquoted)), (OWN, _digest(own)), *((PARAGRAPH, _digest(p)) for p in paragraphs)]
    return list(dict.fromkeys((part, d) for part, d in parts if d))


def quoted(lines: list[str]) -> list[tuple[int, str]]:
    """(part, digest) of everything that the message's quotes say, one mark removed."""
    blocks = [list(b) for marked, b in groupby(lines, lambda x: bool(_MARK.match(x))) if marked]
    return list(dict.fromkeys(p for block in blocks for p in passages([_MARK.sub("", x, count=1) for x in block])))


PARTS = "array<struct<part:int,digest:string>>"


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shape = pa.list_(pa.struct([("part", pa.int32()), ("digest", pa.string())]))
    for batch in batches:
        for rows in text_slices(batch, "text"):
            split = [(t or "").split("\n") for t in rows.column("text").to_pylist()]
            found = [[[{"part": p, "digest": d} for p, d in f(lines)] for lines in split] for f in (passages, quoted)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), rows.column("sent"), pa.array(["\n".join(said(x)).strip() for x in split]),
                 pa.array([max(map(quote_level, x)) for x in split], pa.int32()), *(pa.array(f, shape) for f in found)],
                ["id", "sent", "text", "depth", "says", "quotes"],
            )


def _originals(parsed: DataFrame) -> DataFrame:
    """``id`` and ``parent``: for each reply, the latest earlier message that said what it quotes.

    The messages with one passage may be a third of all, so their times are
    cut into blocks: a quote looks for its original within its own block, then
    takes the latest one of the blocks before.
    """
    event = F.struct("sent", "id")
    says = parsed.select(F.inline("says"), event.alias("at"), F.lit(False).alias("asks"))
    asks = parsed.select(F.inline("quotes"), event.alias("at"), F.lit(True).alias("asks"))
    wanted = asks.select("part", "digest").distinct()
    events = says.join(wanted, ["part", "digest"], "left_semi").union(asks)
    # A few early or late times, such as missing ones, lie in the outer blocks and do not widen the others.
    ends, count = parsed.agg(F.percentile_approx("sent", [0.001, 0.999]), F.count(F.lit(1))).first()
    low, high = ends or (0, 0)
    number = max(TIME_BLOCKS, count // BLOCK_MESSAGES)
    block = F.expr(f"(at.sent - {low}) div {-(-(high - low + 1) // number)}")
    events = events.withColumn("block", F.greatest(F.lit(-1), F.least(F.lit(number), block))).repartition("part", "digest", "block")

    said_at = F.when(~F.col("asks"), F.col("at"))
    # Questions sort before statements at the same place, so no message answers itself.
    within = Window.partitionBy("part", "digest", "block").orderBy("at", F.desc("asks")).rowsBetween(Window.unboundedPreceding, -1)
    near = events.withColumn("near", F.last(said_at, ignorenulls=True).over(within)).where("asks")
    blocks = events.groupBy("part", "digest", "block").agg(F.max(said_at).alias("latest"))
    before = Window.partitionBy("part", "digest").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("far", F.last("latest", ignorenulls=True).over(before)).drop("latest")
    found = near.join(blocks, ["part", "digest", "block"]).withColumn("original", F.coalesce("near", "far"))
    # The most telling part decides, then the latest original.
    best = found.where("original is not null").groupBy(F.col("at.id").alias("id")).agg(
        F.min_by("original", F.struct("part", -F.col("original.sent"), -F.col("original.id"))).alias("original")
    )
    return best.select("id", F.col("original.id").alias("parent"))


def _first_messages(replies: DataFrame) -> DataFrame:
    """``id`` and ``first``: the message that began each reply's conversation.

    Every reply knows its parent; each round it takes over what that one
    knows, which doubles the distance, so few rounds reach any depth. Replies
    that have arrived drop out.
    """
    going, arrived = replies.select("id", F.col("parent").alias("first")), None
    known = going
    while True:
        further = known.select(F.col("id").alias("first"), F.col("first").alias("further"))
        step = going.join(further, "first", "left").select("id", "first", "further").checkpoint()
        there = step.where("further is null").select("id", "first")
        arrived = there if arrived is None else arrived.union(there)
        going = step.where("further is not null").select("id", F.col("further").alias("first"))
        if going.isEmpty():
            return arrived
        known = arrived.union(going)


def link_conversations(messages: DataFrame, text: str = "text", key: str = "message_id", sent: str = "sent") -> DataFrame:
    """Messages as turns of conversations: ``conversation``, ``turn`` (from 1), key, ``parent``, ``depth``, ``text``.

    ``key`` and ``sent`` are whole numbers. ``text`` is what the message says
    itself, without quotes and the lines that introduce them; ``depth`` its
    deepest quote level. ``parent`` is the latest earlier message that said the
    quoted passage, or NULL. ``conversation`` is the key of the first
    message of all linked ones, and turns follow the time sent, then the key, so a reply always
    comes after its original. A message without a link is a conversation of
    its own, as are NULL and empty texts. Keys must be unique: of rows that
    share one, the row with the smallest time and text counts. Rows with a
    NULL key are left out; a NULL time counts as the earliest. Other columns
    are ignored.
    """
    rows = messages.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.coalesce(F.col(sent).cast("long"), F.lit(0)).alias("sent"), F.col(text).alias("text")
    )
    rows = rows.groupBy("id").agg(F.min(F.struct("sent", "text")).alias("row")).select("id", "row.*")
    parsed = rows.mapInArrow(
        _parse, f"id long, sent long, text string, depth int, says {PARTS}, quotes {PARTS}"
    ).checkpoint()
    replies = _originals(parsed).checkpoint()
    turns = parsed.select("id", "sent", "text", "depth").join(replies, "id", "left")
    turns = turns.join(_first_messages(replies), "id", "left").withColumn("conversation", F.coalesce("first", "id"))
    numbered = number_rows(turns.drop("first"), ["conversation"], ["sent", "id"], name="turn")
    return numbered.select("conversation", "turn", F.col("id").alias(key), "parent", "depth", "text")
