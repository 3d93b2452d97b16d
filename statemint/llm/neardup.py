"""Near-duplicate documents by BagMinHash.

A document is the multiset of its five-word shingles. Counts are cut into
layers (0 to 1, 1 to 2, 2 to 3, 3 to 4, 4 to 6, 6 to 8, ...), and every layer
of every shingle has a Poisson process of its own whose rate is the layer's
width. Each point has a level within its layer and counts for the texts whose
count lies above it, so counts between two borders are exact as well. Points
fall into the registers of the signature, each register keeps its earliest
point, and a process stops once it can no longer improve any.
Two documents agree in a register with the probability of their weighted
Jaccard similarity. Registers are banded into buckets; documents that share
a bucket are compared by the exact overlap of their multisets.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statemint.config import stored
from statemint.llm.components import connected_components
from statemint.llm.words import counted, mix, shingle_hashes, text_slices, utf8, word_hashes

SHINGLE_WORDS = 5
SIMILAR_FROM = 0.8
# 32 bands of 6 registers miss a pair of similarity 0.8 about once in 17,000.
BANDS, BAND_REGISTERS = 32, 6
# Documents compared with one copy of an anchor's text.
PARTNERS_PER_BLOCK = 256
# Shingles of a bucket's part that one task holds, twice.
BLOCK_SHINGLES = 1_000_000
_POINTS_AT_ONCE = 1 << 15


def bag_signatures(shingles: np.ndarray, text: np.ndarray, counts: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """One row of registers per text; a text without shingles has infinite ones."""
    seeds, owners, rates, shares = [], [], [], []
    lower, upper, layer = 0, 1, 0
    while (inside := np.flatnonzero(counts > lower)).size:
        layer += 1
        seeds.append(mix(shingles[inside] + np.uint64(layer * 0xD1B54A32D192ED03 % 2**64)))
        owners.append(text[inside])
        rates.append(np.full(len(inside), float(upper - lower)))
        shares.append(np.minimum(1.0, (counts[inside] - lower) / (upper - lower)))
        # Each doubling has two layers of equal width.
        lower, upper = upper, upper + max(1, (1 << upper.bit_length()) >> 2)
    found = np.full((texts, registers), np.inf)
    if not seeds:
        return found
    seed, owner, rate, share = (np.concatenate(x) for x in (seeds, owners, rates, shares))
    time, drawn = np.zeros(len(seed)), 0
    while len(seed):
        width = max(1, min(64, _POINTS_AT_ONCE // len(seed)))
        turns = np.arange(drawn + 1, drawn + width + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        random = mix(seed[:, None] + turns[None, :])
        gaps = -np.log(((random >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53) / rate[:, None]
        gaps[:, 0] += time
        points = np.cumsum(gaps, axis=1)
        register = ((random & np.uint64(2047)) * np.uint64(registers) >> np.uint64(11)).astype(np.int64)
        time, drawn = points[:, -1].copy(), drawn + width
        if (cut := np.flatnonzero(share < 1)).size:
            level = (mix(random[cut] + np.uint64(0xA0761D6478BD642F)) >> np.uint64(11)).astype(np.float64) / 2.0**53
            points[cut] = np.where(level < share[cut, None], points[cut], np.inf)
        np.minimum.at(found.reshape(-1), (owner[:, None] * registers + register).reshape(-1), points.reshape(-1))
        alive = time < found.max(axis=1)[owner]
        seed, owner, rate, share, time = seed[alive], owner[alive], rate[alive], share[alive], time[alive]
    return found


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's key, a digest of its words, its number of shingles and its buckets."""
    for batch in batches:
        for part in text_slices(batch, "text"):
            words, bounds = word_hashes(*utf8(part.column("text")))
            shingles, text, counts = counted(*shingle_hashes(words, bounds, SHINGLE_WORDS))
            registers = bag_signatures(shingles, text, counts, len(part), BANDS * BAND_REGISTERS)
            bits = registers.view(np.uint64).reshape(len(part), BANDS, BAND_REGISTERS)
            bucket = np.tile(np.arange(BANDS, dtype=np.uint64), (len(part), 1))
            for k in range(BAND_REGISTERS):
                bucket = mix(bucket * np.uint64(31) + bits[:, :, k])
            raw, some = words.tobytes(), np.diff(bounds) > 0
            node = [blake2b(raw[8 * a : 8 * b], digest_size=16).digest() if b > a else None for a, b in zip(bounds, bounds[1:], strict=False)]
            size = np.bincount(text, counts, len(part)).astype(np.int64)
            offsets = np.concatenate(([0], np.cumsum(np.where(some, BANDS, 0)))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(node, pa.binary()), pa.array(size),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(bucket[some].reshape(-1).view(np.int64)))],
                ["key", "node", "size", "buckets"],
            )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of similar documents, from rows where each anchor comes right before its partners."""
    anchor, own, own_counts, own_size = None, None, None, 0
    for batch in batches:
        for part in text_slices(batch, "text"):
            words, bounds = word_hashes(*utf8(part.column("text")))
            shingles, text, counts = counted(*shingle_hashes(words, bounds, SHINGLE_WORDS))
            ends = np.searchsorted(text, np.arange(len(part) + 1))
            a, b = [], []
            anchors, nodes = part.column("anchor").to_pylist(), part.column("node").to_pylist()
            for i, (this, node) in enumerate(zip(anchors, nodes, strict=True)):
                s, c = shingles[ends[i] : ends[i + 1]], counts[ends[i] : ends[i + 1]]
                if node == this:
                    anchor, own, own_counts, own_size = this, s, c, int(c.sum())
                elif this == anchor and len(own) and len(s):
                    at = np.minimum(np.searchsorted(own, s), len(own) - 1)
                    same = own[at] == s
                    overlap = int(np.minimum(own_counts[at[same]], c[same]).sum())
                    if overlap >= SIMILAR_FROM * (own_size + int(c.sum()) - overlap):
                        a.append(this)
                        b.append(node)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])


def _spanning_links(bucket: list[tuple]) -> list[tuple[bytes, bytes]]:
    """Links that join the classes of similar documents in one bucket, from (node, root, shingles, counts) each."""
    names = {root: i for i, root in enumerate(dict.fromkeys(root for _, root, _, _ in bucket))}
    if len(names) < 2:
        return []
    root = np.array([names[r] for _, r, _, _ in bucket])
    sizes = np.array([c.sum() for *_, c in bucket])
    shingles, counts = (np.concatenate([x[k] for x in bucket]) for k in (2, 3))
    owner = np.repeat(np.arange(len(bucket)), [len(s) for _, _, s, _ in bucket])
    order = np.argsort(shingles, kind="stable")
    shingles, counts, owner = shingles[order], counts[order], owner[order]
    links = []
    # Every pair of different classes has a member outside the largest one.
    for x in np.flatnonzero(root != np.bincount(root).argmax()):
        first = np.searchsorted(shingles, bucket[x][2], "left")
        many = np.searchsorted(shingles, bucket[x][2], "right") - first
        at = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
        both = np.minimum(counts[at], np.repeat(bucket[x][3], many))
        overlap = np.bincount(owner[at], both, len(bucket))
        for y in np.flatnonzero((overlap >= SIMILAR_FROM * (sizes + sizes[x] - overlap)) & (root != root[x])):
            if root[y] != root[x]:
                links.append((bucket[x][0], bucket[y][0]))
                root[root == root[y]] = root[x]
    return links


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between classes, from rows where the members of a bucket's block follow each other."""

    def linked(bucket: list[tuple]) -> pa.RecordBatch:
        links = _spanning_links(bucket)
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.binary()) for k in (0, 1)], ["a", "b"])

    block, members = None, []
    for batch in batches:
        for part in text_slices(batch, "text"):
            words, bounds = word_hashes(*utf8(part.column("text")))
            shingles, text, counts = counted(*shingle_hashes(words, bounds, SHINGLE_WORDS))
            ends = np.searchsorted(text, np.arange(len(part) + 1))
            keys = zip(*(part.column(c).to_pylist() for c in ("bucket", "i", "j")), strict=True)
            own = zip(keys, part.column("node").to_pylist(), part.column("root").to_pylist(), strict=True)
            for i, (key, node, root) in enumerate(own):
                if key != block:
                    yield linked(members)
                    block, members = key, []
                members.append((node, root, shingles[ends[i] : ends[i + 1]].copy(), counts[ends[i] : ends[i + 1]].copy()))
    yield linked(members)


def _links_between_classes(shared: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` of similar documents that share a bucket but not yet a class.

    A bucket is cut into parts of bounded size and every two parts meet in one
    task, which gives only the links that join classes, never all pairs.
    """
    members = shared.select("bucket", "node", "size").join(classes, "node", "left")
    members = members.withColumn("root", F.coalesce("root", "node"))
    mixed = members.groupBy("bucket").agg(
        F.min("root").alias("low"), F.max("root").alias("high"), F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("parts")
    ).where("low <> high").select("bucket", "parts")
    members = members.join(mixed, "bucket").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    rows = members.select("bucket", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "node", "root")
    rows = rows.join(texts, "node").select("bucket", "i", "j", "node", "root", "text")
    rows = rows.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
    return rows.mapInArrow(_compare_buckets, "a binary, b binary")


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose multisets overlap enough. ``texts`` has ``node`` and ``text``."""
    blocks = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / PARTNERS_PER_BLOCK).alias("blocks"))
    dealt = pairs.join(blocks, "a").select(
        F.col("a").alias("anchor"), F.col("b").alias("node"), F.pmod(F.xxhash64("b"), F.col("blocks")).alias("block")
    )
    anchors = dealt.select("anchor", F.col("anchor").alias("node"), "block").distinct()
    rows = dealt.union(anchors).join(texts, "node")
    first = F.when(F.col("node") == F.col("anchor"), 0).otherwise(1)
    rows = rows.select("anchor", "block", first.alias("turn"), "node", "text")
    rows = rows.repartition("anchor", "block").sortWithinPartitions("anchor", "block", "turn")
    return rows.select("anchor", "node", "text").mapInArrow(_compare, "a binary, b binary")


def _size_allows(a: str, b: str) -> Column:
    """Multisets of very different sizes cannot be similar."""
    return F.least(a, b) >= SIMILAR_FROM * F.greatest(a, b)


def near_duplicate_classes(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every document's class of near duplicates: key and ``class_id``, the smallest key of its class.

    Documents are linked when the multisets of their five-word shingles have a
    weighted Jaccard similarity of 0.8 or more; texts with the same words in
    the same order always are. Classes are the connected components. A text of
    fewer than five words is one shingle. A NULL text, or one without a word,
    is in a class of its own. One row per input row, repeated rows included;
    rows with a NULL key are compared with none and get a NULL class. Other
    columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    signed = stored(rows.mapInArrow(_sign, f"key {kind}, node binary, size long, buckets array<long>"))
    known = signed.where("key is not null and node is not null")

    # Documents with the same words are one node from here on.
    nodes = known.groupBy("node").agg(F.min(F.struct("key", "size", "buckets")).alias("first"))
    nodes = nodes.select("node", "first.key", "first.size", "first.buckets")
    members = nodes.select("node", "size", F.explode("buckets").alias("bucket"))
    ends = members.groupBy("bucket").agg(
        F.min(F.struct("node", "size")).alias("low"), F.max(F.struct("node", "size")).alias("high")
    ).where("low.node <> high.node")
    shared = stored(members.join(ends, "bucket"))

    # Everyone meets the first and the last of its bucket.
    met = shared.select("node", "size", F.explode(F.array("low", "high")).alias("end")).where("node <> end.node")
    met = met.where(_size_allows("size", "end.size"))
    pairs = met.select(F.least("node", "end.node").alias("a"), F.greatest("node", "end.node").alias("b")).distinct()
    pairs = stored(pairs)
    reached = nodes.select("node", "key").join(shared.select("node").distinct(), "node")
    texts = stored(rows.join(reached, "key").select("node", "text"))
    links = stored(_similar(pairs, texts))
    classes = connected_components(links)

    # Members of different classes that still share a bucket are compared there.
    more = stored(_links_between_classes(shared, classes, texts))
    if not more.isEmpty():
        classes = connected_components(links.union(more))

    rooted = known.select("key", "node").distinct().join(classes, "node", "left")
    rooted = rooted.withColumn("root", F.coalesce("root", "node"))
    # Stored, so that the join below deals both sides anew and can split a class with very many rows.
    least = stored(rooted.groupBy("root").agg(F.min("key").alias("class_id")))
    named = rooted.join(least, "root").select("key", "node", "class_id")
    out = signed.select("key", "node").join(named, ["key", "node"], "left")
    return out.select(F.col("key").alias(key), F.coalesce("class_id", "key").alias("class_id"))


def keep_one_per_class(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The documents without their near duplicates: of each class the one with the smallest key stays.

    All columns are unchanged. Of rows with equal key and text one stays. Rows
    that share a key but not a text go only if each has a near duplicate with
    a smaller key. Rows with a NULL key stay.
    """
    classes = near_duplicate_classes(docs, text, key)
    extra = classes.groupBy(key).agg(F.every(F.col(key) != F.col("class_id")).alias("extra")).where("extra").select(key)
    kept = docs.where(F.col(key).isNotNull()).join(extra, key, "left_anti").dropDuplicates([key, text])
    return kept.union(docs.where(F.col(key).isNull()))
