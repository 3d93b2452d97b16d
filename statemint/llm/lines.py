"""Lines that many documents repeat, such as menus, notices and footers, kept once.

Lines are compared by a 128-bit hash of their normalised text, so only hashes
and positions are exchanged while repeated lines are counted. The texts move
once, to meet the positions that they lose.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A line counts as repeated if it has this many characters and stands in this many documents.
LEAST_CHARS = 40
LEAST_DOCUMENTS = 5

_SPACE = " \t\n\x0b\x0c\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINE, _DOCUMENT = ["line_a", "line_b"], ["doc_a", "doc_b"]


def _hashes(names: list[str], *values: Column | str) -> list[Column]:
    """Two independent 64-bit hashes of the values."""
    return [F.xxhash64(F.lit(seed), *values).alias(name) for seed, name in enumerate(names)]


def normal_line(line: Column) -> Column:
    """The line without white space around it and with A to Z in lower case."""
    bare = F.btrim(line, F.lit(_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _LOWER))


def _without(text: Column, positions: Column) -> Column:
    """The text without the lines at the given positions, counted from 0."""

    def rest(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
        return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")

    # The lines are bound to a lambda's variable, so that the text is split once and not for every line.
    return F.transform(F.array(F.split(text, "\n", -1)), rest)[0]


def drop_repeated_lines(
    docs: DataFrame, text: str = "text", key: str = "doc_id", least_chars: int = LEAST_CHARS,
    least_documents: int = LEAST_DOCUMENTS,
) -> DataFrame:
    """Documents without repeated lines: key, text, ``n_lines`` (before) and ``n_dropped``.

    Lines end at ``\\n`` and are equal if their :func:`normal_line` is. Lines of
    ``least_chars`` characters or more that stand in ``least_documents``
    documents or more are dropped from all of them but the one with the
    largest key, which keeps every place where it has the line. All other
    lines stay in their order.

    A NULL or empty text is one empty line. Equal rows count as one document
    and get equal results; rows that share a key but not a text are documents
    of their own, and all of them keep the line if the key is the largest. A
    NULL key is smaller than any other. An empty table gives an empty one.
    Other columns are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).select(
        "key", "text", *_hashes(_DOCUMENT, "key", "text")
    )
    line = F.col("line")
    places = (
        rows.select("key", *_DOCUMENT, F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
        # The first test is cheap and spares most short lines the second one.
        .where((F.octet_length(line) >= least_chars) & (F.char_length(F.btrim(line, F.lit(_SPACE))) >= least_chars))
        .select("key", *_DOCUMENT, "at", *_hashes(_LINE, normal_line(line)))
        .groupBy(*_LINE, *_DOCUMENT).agg(F.max("key").alias("key"), F.collect_list("at").alias("at"))
    )
    # As the counted lines keep their places, both uses of them are one exchange, and the texts are split once.
    repeated = places.groupBy(*_LINE).agg(
        F.count(F.lit(1)).alias("documents"), F.sum(F.size("at")).alias("lines"), F.max("key").alias("keeper")
    ).where((F.col("documents") >= least_documents) & (F.col("lines") >= least_documents))
    # A join key of its own makes Spark exchange both sides for the join, and so deal out a line that very many have.
    pair = F.xxhash64(*_LINE).alias("pair")
    lost = (
        places.select("*", pair).join(repeated.select("*", pair), ["pair", *_LINE]).where(~F.col("key").eqNullSafe(F.col("keeper")))
        .groupBy(*_DOCUMENT).agg(F.flatten(F.collect_list("at")).alias("lost"))
    )
    breaks = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
    return rows.join(lost, _DOCUMENT, "left").select(
        F.col("key").alias(key),
        F.when(F.col("lost").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("lost"))).alias("text"),
        (breaks + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("lost"), F.lit(0)).cast("long").alias("n_dropped"),
    )
