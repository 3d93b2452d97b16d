"""Licence lookup by canonical digest, with DataFrame functions only.

A text is normalised until equal licences are equal strings: lower case, no
punctuation or layout, no copyright lines or licence titles, one spelling for
words spelled in several ways. Digests of the whole text, of its paragraphs
and of its lines then meet the digests of known licences in a hash join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statemint.llm.license_texts import known_texts, long_text_digests

# Spellings that count as equal, as in the matching guidelines for licence lists.
SPELLINGS = {
    "licence": "license", "sub-license": "sublicense", "non-commercial": "noncommercial",
    "non-infringement": "noninfringement", "copyright owner": "copyright holder", "per cent": "percent",
    "merchantibility": "merchantability", "organisation": "organization", "modelled": "modeled",
}
# Not followed by a word that goes on with a sentence or list item, as in "copyright notice" or "(c) You must".
NO_SENTENCE = (
    r"(?![^\S\n]*(?:[.,;)]|$|(?:notices?|holders?|owners?|licen[cs]es?|laws?|interests?|statements?|rights?|treaty|permission|"
    r"protection|disclaimers?|infringement|and|or|in|of|on|to|is|as|are|for|if|may|that|you|the|any|an?|no|under|must|it|its|"
    r"when|where|with|this|such|resulting|accompany|prohibit|requiring|limiting|declining)\b(?![^\n]*\b(?:19|20)\d\d\b)))"
)

# Lines that only state a copyright or a title. Looking ahead over a whole line happens once for it, at its beginning.
_LEAD = r"[^\p{L}\n]*"
STATEMENT_LINES = (
    rf"{_LEAD}(?:(?:copyright|\(c\)|©){NO_SENTENCE}[^\n]*|all rights reserved\.?[^\S\n]*)",
    rf"(?![^\n]*under){_LEAD}(?:the )?[a-z0-9 -]{{2,20}} licen[cs]e(?: \([a-z0-9 -]+\))?[^\S\n]*",
)


def canonical_text(text: Column) -> Column:
    """The text with one line per non-empty line, each reduced to lower-case letters and digits.

    Lines that only state a copyright or a licence's title become empty. NULL stays NULL.
    """
    out = F.lower(F.regexp_replace(text, r"\r\n?", "\n"))
    out = F.regexp_replace(out, rf"(?m)^(?:{'|'.join(STATEMENT_LINES)})$", "")
    for other, one in SPELLINGS.items():
        out = F.replace(out, F.lit(other), F.lit(one))
    return F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", "")


def _digest(canonical: Column) -> Column:
    return F.md5(F.replace(canonical, F.lit("\n"), F.lit("")))


def known_digests(rows: DataFrame) -> DataFrame:
    """``digest, license, kind`` from known licences given as ``license, kind, text``."""
    return rows.select(_digest(canonical_text(F.col("text"))).alias("digest"), "license", "kind").groupBy("digest").agg(
        F.min("license").alias("license"), F.min("kind").alias("kind")
    )


def built_in_licenses(docs: DataFrame) -> DataFrame:
    """The licences this package knows, as ``license, kind, text``: a few hundred short rows."""
    return docs.sparkSession.createDataFrame(known_texts(), "license string, kind string, text string")


def built_in_digests(docs: DataFrame) -> DataFrame:
    """``digest, license, kind`` of the built-in licences and of the long ones that are known by digest only."""
    long = docs.sparkSession.createDataFrame(long_text_digests(), "digest string, license string, kind string")
    return known_digests(built_in_licenses(docs)).union(long).dropDuplicates(["digest"])


def find_licenses(docs: DataFrame, known: DataFrame | None = None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The licence of every document: key, ``license``, ``whole_text``, ``licenses``, ``places``.

    ``licenses`` lists all licences found in the document in order of name and
    ``places`` counts the distinct paragraphs and lines that match. ``license``
    is the one of the whole text if that is a known licence (``whole_text`` is
    then true), else the only one found, else NULL. One row per distinct key;
    rows that share a key count as one document, and NULL keys as one more.
    NULL, empty and unlicensed texts get a NULL licence and an empty list.
    ``known`` adds nothing by itself: it replaces the built-in licences. Other
    columns of ``docs`` are ignored.
    """
    digests = known_digests(known) if known is not None else F.broadcast(built_in_digests(docs))
    rows = docs.select(F.col(key).alias("key"), canonical_text(F.col(text)).alias("canonical"))
    trimmed = F.regexp_replace("canonical", r"\A\n+|\n+\z", "")
    whole = _digest(trimmed)
    parts = F.concat(F.split(trimmed, r"\n{2,}"), F.split(trimmed, r"\n"))
    parts = F.array_distinct(F.transform(F.filter(parts, lambda p: F.length(p) > 0), _digest))
    units = rows.select("key", whole.alias("whole"), F.explode(F.array_union(F.array(whole), parts)).alias("digest"))
    found = units.join(digests, "digest").groupBy("key").agg(
        F.max(F.when(F.col("digest") == F.col("whole"), F.col("license"))).alias("whole_license"),
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.count_distinct("digest").alias("places"),
    )
    keys = docs.select(F.col(key).alias("key")).distinct()
    out = keys.join(found.withColumnRenamed("key", "found"), F.col("key").eqNullSafe(F.col("found")), "left")
    licenses = F.coalesce("licenses", F.array().cast("array<string>"))
    return out.select(
        F.col("key").alias(key),
        F.coalesce("whole_license", F.when(F.size(licenses) == 1, licenses[0])).alias("license"),
        F.col("whole_license").isNotNull().alias("whole_text"),
        licenses.alias("licenses"),
        F.coalesce("places", F.lit(0)).alias("places"),
    )
