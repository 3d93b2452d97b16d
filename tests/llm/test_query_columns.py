"""Every column of the corpus jobs equals a brute-force version over a small set of odd tables."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from statemint.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, odd):
    return [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]


def test_nearest_embeddings(spark, odd):
    vectors = {}
    for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect():
        if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            vectors[r.vec_id] = np.array([math.floor(64 * x) for x in r.embedding], np.int64)
    want = set()
    for query in (v for v in vectors if v % 20 == 0):
        scores = sorted((-int(vectors[query] @ vectors[v]), v) for v in vectors if v != query)[:20]
        want |= {(query, rank, v, -score) for rank, (score, v) in enumerate(scores, 1)}
    got = queries.nearest_embeddings(spark, odd).select("query_id", "rank", "vec_id", "score").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_document_shards(spark, odd, texts):
    rows = queries.document_shards(spark, odd).collect()
    facts = Counter((d, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in texts)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in rows) == facts
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_filters_touch_few_shards(spark, sf001):
    rows = queries.document_shards(spark, sf001).collect()
    for columns in (("source",), ("lang",), ("source", "lang"), ("source", "lang", "size")):
        # Sizes count by their power of two.
        cells = defaultdict(list)
        for r in rows:
            cells[tuple(r[c].bit_length() if c == "size" else r[c] for c in columns)].append(r.shard)
        touched = sum(len(set(shards)) for shards in cells.values())
        dealt_at_random = sum(16 * (1 - (15 / 16) ** len(shards)) for shards in cells.values())
        assert touched < 0.6 * dealt_at_random


def test_document_secrets(spark, odd, texts):
    assign = re.compile(r"""(?:[Pp][Aa][Ss]{2}[Ww][Oo][Rr][Dd]|[Pp][Aa][Ss]{2}[Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|"""
                        r"""[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    kinds = (("assign", assign, 1, 12), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16))
    want = Counter()
    for doc_id, text in texts:
        spans = [
            (m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern, group, least) in enumerate(kinds)
            for m in pattern.finditer(text or "") if len(m[group]) >= least
        ]
        found = [sum(order == k for _, order, _ in spans) for k in range(3)]
        want[doc_id, *found, sha256(",".join(s for *_, s in sorted(spans)))] += 1
    got = queries.document_secrets(spark, odd).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    assert Counter(map(tuple, got)) == want and sum(n for row, n in want.items() if row[1]) > 0


def test_document_benchmark_text(spark, odd, texts):
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{odd}/benchmark.parquet").collect():
        item = words(r.text)
        if r.item_id is not None:
            for at in range(max(len(item) - 9, min(1, len(item)))):
                windows[tuple(item[at : at + 10])].add(str(r.item_id))
    lengths, want = {len(w) for w in windows}, Counter()
    for doc_id, text in texts:
        own, hit, items = words(text), set(), set()
        for length in lengths:
            for at in range(len(own) - length + 1):
                if found := windows.get(tuple(own[at : at + length])):
                    hit.update(range(at, at + length))
                    items |= found
        want[doc_id, len(own), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit)] += 1
    got = queries.document_benchmark_text(spark, odd)
    got = got.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated").collect()
    assert Counter(map(tuple, got)) == want


def _similar_pairs(bags: list[Counter]) -> set[tuple[int, int]]:
    """All pairs with a weighted Jaccard similarity of 0.8 or more, none missed.

    Such a pair shares one of the rarest elements of either bag, as many as a fifth of its size and one more.
    """
    common = Counter(shingle for bag in bags for shingle in bag)
    seen, pairs = defaultdict(list), set()
    for i, bag in enumerate(bags):
        elements = sorted(((common[s], s, k) for s, n in bag.items() for k in range(n)))
        partners = set()
        for element in elements[: len(elements) - math.ceil(0.8 * len(elements)) + 1]:
            partners.update(seen[element])
            seen[element].append(i)
        for j in partners:
            shared = (bag & bags[j]).total()
            if shared >= 0.8 * (bag.total() + bags[j].total() - shared):
                pairs.add((j, i))
    return pairs


def _classes(docs: list[tuple[int, str | None]]) -> tuple[dict[int, int], list[tuple[int, int]]]:
    """Each document's smallest fellow in its class, and the links between different texts, as pairs of documents."""
    members = defaultdict(list)
    for doc_id, text in docs:
        members[tuple(words(text)) or doc_id].append(doc_id)
    distinct = [own for own in members if isinstance(own, tuple)]
    pairs = _similar_pairs([Counter(own[i : i + 5] for i in range(max(1, len(own) - 4))) for own in distinct])
    root = {own: own for own in members}

    def top(own):
        while root[own] != own:
            own = root[own]
        return own

    for a, b in pairs:
        root[top(distinct[a])] = top(distinct[b])
    classes = defaultdict(list)
    for own, ids in members.items():
        classes[top(own)] += ids
    return {d: min(ids) for ids in classes.values() for d in ids}, [(members[distinct[a]][0], members[distinct[b]][0]) for a, b in pairs]


def test_document_classes_miss_no_link(spark, tmp_path):
    rng = np.random.default_rng(9)
    docs = []
    for _ in range(80):
        text = rng.integers(0, 5000, 200)
        # Each copy has some words of its own; its similarity to the first lies between 0.8 and 1, that of two copies may be less.
        for changed in rng.integers(0, 5, 5):
            copy = text.copy()
            copy[rng.integers(0, 200, changed)] = rng.integers(5000, 9999, changed)
            docs.append((len(docs), " ".join(f"w{w}" for w in copy)))
    docs += [(len(docs), None), (len(docs) + 1, ""), (len(docs) + 2, "one two")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want, links = _classes(docs)
    assert {r.doc_id: r.class_id for r in queries.document_classes(spark, str(tmp_path)).collect()} == want
    assert len(links) > 300
