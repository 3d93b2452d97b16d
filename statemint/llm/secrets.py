"""Secret scanning by patterns and by dictionary-primed compression.

Three patterns find secrets with a known shape. Other strings are judged by
novelty: a candidate near a word that announces a secret is compressed with a
zstandard dictionary made of the text around it, the document's own
identifiers and common programming words. A string that costs nearly as many
bytes as random characters is no name, and is reported with all its copies.

Between the marks of a private key everything is sensitive, whatever stands
around its lines. If the longest of them is incompressible, all are reported.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice, pairwise
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemint.llm.words import text_slices

ASSIGNED, ACCESS, HEX, NOVEL = "assign", "access", "hex", "novel"

# Known shapes and the least length of what they must hold.
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12

# The last line of a key block may be shorter than other candidates.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}|(?<=\n)[A-Za-z0-9+/=]{1,19}(?=\r?\n-----END )")
MIN_CANDIDATE = 20
_KEY_BEGIN, _KEY_END = re.compile(r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----"), "-----END "
# Parts of a key's lines; a line break written as an escape is none.
_KEY_LINE = re.compile(r"\\[rn]|([A-Za-z0-9+/=]+)")
# Names that a text uses again and again; the most frequent ones prime the dictionary.
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]{4,63}")
IDENTIFIERS = 256
# What may stand between the parts of one secret: line breaks, also escaped ones, dots and quotes.
_WITHIN_SECRET = re.compile(r"""(?:\\[rn]|[\s."'\\])*""")
# Letters and numbers between separators: a name, however new it is, if the letters form words.
_NAME = re.compile(r"[+/_=-]*(?:(?:[A-Za-z]+|[0-9]+)(?:[+/_=-]+|$))+")
_LETTERS = re.compile(r"[a-z]+")
# Each letter and those that often follow it: 87% of the letter pairs in names and English words, 28% of random ones.
_FOLLOWERS = (
    "abcdgilmnprsty baeilou caehiklortu dadeios eacdefgilmnprstvx faefiloru ger haeio iabcdefglmnoprstvz ke ladeilostuy "
    "maeimop nacdefgiostu ocdglmnoprstuvw paeiloprtuy qu racdeikmnorstuy sacehilopstu tacehilorstuy uabelmnprst vaei wi xet yp ze"
)
_PAIRS = frozenset(own[0] + after for own in _FOLLOWERS.split() for after in own[1:])
# Share of such pairs from which letters count as words: in the whole string, and in each of its long parts.
WORDS_FROM, PART_FROM, LONG_PART = 0.6, 0.5, 8
_SENSITIVE = re.compile(
    r"password|passwd|passphrase|secret|token|credential|bearer|authorization|private|signature|\bpwd\b|key\b", re.IGNORECASE | re.ASCII
)
# Words of code that are never secrets; they prime every dictionary.
_COMMON = (
    b"public static final private protected String return import package function const undefined "
    b"application/json content-type authorization bearer username password secret access_token refresh_token "
    b"client_id client_secret api_key private_key configuration environment development production example "
    b"localhost https://www.example.com/ index.html abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 "
)
# How far before a candidate a sensitive word counts, and how much text around it primes the dictionary.
CONTEXT_CHARS = 48
_COUNTED_CHARS = 1 << 20
SURROUNDING_CHARS = 2048
# Marginal bytes per character: 0.67 for long random hexadecimal text and near 1 for random letters
# and digits, but under 0.5 for what the text around or common names already hold.
NOVEL_FROM = 0.62


class Span(NamedTuple):
    """A secret's kind and its first and past-the-end character."""

    kind: str
    start: int
    end: int

    def __str__(self) -> str:
        return f"{self.kind}:{self.start}:{self.end}"


def patterned_spans(text: str) -> list[Span]:
    """Spans of the three known shapes, by start; of equal starts in the order assign, access, hex."""
    found = [Span(ASSIGNED, *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [Span(ACCESS, *m.span()) for m in _ACCESS.finditer(text)]
    found += [Span(HEX, *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: s.start)


def is_name(candidate: str) -> bool:
    """Whether a string consists of words and numbers. About 1 in 150 random strings of 20 letters passes too."""
    if not _NAME.fullmatch(candidate):
        return False
    parts = [(sum(a + b in _PAIRS for a, b in pairwise(part)), len(part) - 1) for part in _LETTERS.findall(candidate.lower())]
    return sum(known for known, _ in parts) >= WORDS_FROM * sum(pairs for _, pairs in parts) and all(
        known >= PART_FROM * pairs for known, pairs in parts if pairs >= LONG_PART
    )


def _value(candidate: str) -> str:
    """What stands after the last equals sign, padding aside, if that is long enough to be a candidate."""
    value = candidate[candidate.rstrip("=").rfind("=") + 1 :]
    return value if len(value) >= MIN_CANDIDATE else candidate


def identifiers(text: str) -> bytes:
    """The text's most frequent names, the most frequent last, where a dictionary is cheapest to point to.

    Only strings made of words are names: a secret that stands several times must not explain itself.
    """
    counts: Counter[str] = Counter()
    for start in range(0, len(text), _COUNTED_CHARS):
        counts.update(_IDENTIFIER.findall(text, start, start + _COUNTED_CHARS))
    common = (name for name, n in counts.most_common(2 * IDENTIFIERS) if n > 1 and is_name(name.replace("_", "-")))
    return " ".join(reversed([*islice(common, IDENTIFIERS)])).encode()


def novelty(text: str, start: int, end: int, names: bytes = b"") -> float:
    """Compressed bytes that the candidate adds, per character, given the text around it and the text's own ``names``.

    Copies of the candidate, or of the value it assigns, say nothing about
    it and are blanked out first.
    """
    # Wide enough to hold copies that the border would cut.
    reach = SURROUNDING_CHARS + end - start
    value = _value(text[start:end])
    blank = " " * len(value)
    before = text[max(0, start - reach) : start].replace(value, blank)[-SURROUNDING_CHARS:]
    after = text[end : end + reach].replace(value, blank)[:SURROUNDING_CHARS]
    content = _COMMON + names + after.encode() + before.encode()
    primed = zstandard.ZstdCompressor(
        level=9, dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        write_content_size=False,
    )
    context = before[-CONTEXT_CHARS:].encode()
    return (len(primed.compress(context + text[start:end].encode())) - len(primed.compress(context))) / (end - start)


def key_spans(text: str, known: list[Span]) -> list[Span]:
    """The lines of private keys, without the characters that a known span covers."""
    found, end = [], 0
    taken = iter([*known, Span("", len(text) + 1, len(text) + 1)])
    reached, ahead = 0, next(taken)
    for begin in _KEY_BEGIN.finditer(text):
        start = begin.end()
        if start < end:
            continue
        end = text.find(_KEY_END, start)
        if end < 0:
            break
        lines = [m.span() for m in _KEY_LINE.finditer(text, start, end) if m[1]]
        whole = [i for i, (a, b) in enumerate(lines) if b - a >= MIN_CANDIDATE]
        longest = max((lines[i] for i in whole), key=lambda x: x[1] - x[0], default=None)
        if longest is None or novelty(text, *longest) < NOVEL_FROM:
            continue
        # What follows the last whole line is the key's rest and its checksum.
        for a, b in [*(lines[i] for i in whole), *lines[whole[-1] + 1 :]]:
            while ahead.start < b:
                if ahead.start > max(a, reached):
                    found.append(Span(NOVEL, max(a, reached), ahead.start))
                reached, ahead = max(reached, ahead.end), next(taken)
            if max(a, reached) < b:
                found.append(Span(NOVEL, max(a, reached), b))
    return found


def novel_spans(text: str, known: list[Span]) -> list[Span]:
    """Incompressible strings in a sensitive context that no known span touches.

    The context reaches from one candidate to the next while only line breaks,
    dots or quotes lie between them, as in key blocks and signed tokens.
    """
    found, taken = [], iter([*known, Span("", len(text) + 1, len(text) + 1)])
    reached, ahead = 0, next(taken)
    sensitive, before, names = False, 0, None
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        while ahead.start < end:
            reached, ahead = max(reached, ahead.end), next(taken)
        follows = sensitive and _WITHIN_SECRET.fullmatch(text, before, start) is not None
        sensitive = follows or _SENSITIVE.search(text, max(0, start - CONTEXT_CHARS), start) is not None
        before = end
        if not sensitive or reached > start:
            continue
        if end - start < MIN_CANDIDATE:
            # Too short to measure: it is what the line before it is.
            novel = follows and bool(found) and _WITHIN_SECRET.fullmatch(text, found[-1].end, start) is not None
        else:
            names = identifiers(text) if names is None else names
            novel = not is_name(m[0]) and novelty(text, start, end, names) >= NOVEL_FROM
        if novel:
            found.append(Span(NOVEL, start, end))
    return found


def with_copies(text: str, known: list[Span], novel: list[Span]) -> list[Span]:
    """The novel spans and all other places of the same strings that no known span touches."""
    values = defaultdict(set)
    for span in novel:
        value = _value(text[span.start : span.end])
        if len(value) >= MIN_CANDIDATE:
            values[value[:MIN_CANDIDATE]].add(value)
    if not values:
        return novel
    found, taken = list(novel), iter(sorted([*known, *novel, Span("", len(text) + 1, len(text) + 1)], key=lambda s: s.start))
    reached, ahead = 0, next(taken)
    # A copy has the characters of a candidate, so it lies within one.
    for m in _CANDIDATE.finditer(text):
        at = m.start()
        while at <= m.end() - MIN_CANDIDATE:
            same = [v for v in values.get(text[at : at + MIN_CANDIDATE], ()) if text.startswith(v, at)]
            end = at + max(map(len, same), default=0)
            while same and ahead.start < end:
                reached, ahead = max(reached, ahead.end), next(taken)
            if same and reached <= at:
                found.append(Span(NOVEL, at, end))
            at = max(at + 1, end)
    return found


def find_spans(text: str | None) -> list[Span]:
    """All secrets of one text by start; patterned ones come first at equal starts."""
    if not text:
        return []
    known = patterned_spans(text)
    keys = key_spans(text, known)
    settled = sorted([*known, *keys], key=lambda s: s.start)
    novel = [*keys, *novel_spans(text, settled)]
    return sorted(known + with_copies(text, known, novel), key=lambda s: s.start)


SPANS = "array<struct<kind:string,start:long,end:long>>"


def find_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every document's secrets: key and ``secrets``, an array of kind, start and end in characters.

    Kinds are ``assign``, ``access``, ``hex`` and ``novel``; spans of different
    patterns may overlap, novel ones touch no other. One row per input row,
    repeated rows included. NULL and empty texts have no secrets. Other
    columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            for part in text_slices(batch, "text"):
                spans = [[s._asdict() for s in find_spans(t)] for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(spans, shape)], ["key", "secrets"])

    return rows.mapInArrow(scan, f"key {kind}, secrets {SPANS}").withColumnRenamed("key", key)


def mask_secrets(docs: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``; overlapping spans become one mark.

    Rows without secrets, NULL texts and all other columns are unchanged.
    """
    at = docs.columns.index(text)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, at):
                texts = []
                for t in part.column(at).to_pylist():
                    pieces, reached = [], 0
                    for span in find_spans(t):
                        if span.start >= reached:
                            pieces += [t[reached : span.start], mark]
                        reached = max(reached, span.end)
                    texts.append("".join([*pieces, t[reached:]]) if pieces else t)
                yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)
