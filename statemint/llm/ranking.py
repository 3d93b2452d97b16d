"""Ranked lexical search: the best documents for each item of a list, over all documents.

Documents are first reduced to the terms that some item has, and these are put
in order of their frequency in the corpus. Sorted that way, documents with the
same frequent terms share the paths of a prefix tree. Every subtree knows the
most occurrences of each term and the smallest length norm beneath it. Both
bound the scores there, so the search for an item goes depth first into the most
promising subtree and leaves out those that cannot reach its best list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statemint.config import work_folder
from statemint.llm.words import counted, text_slices, utf8, word_hashes

BEST = 20
# Item text whose terms are looked for at once; longer lists of items are searched in several passes.
PART_BYTES = 1 << 19
# A tree is built from so many documents, or so many of their terms; so few of its documents are not divided further.
TREE_TERMS = 1 << 21
TREE_DOCUMENTS = 1 << 15
LEAF_DOCUMENTS = 512
# Documents that share so many of their most frequent terms are never told apart by the tree.
PATH_TERMS = 48
# Short lists that the first step of the final merge joins.
MERGE_FAN_IN = 256


@dataclass
class Items:
    """Items as counted terms: term numbers point into the sorted hashes of the vocabulary."""

    ids: list[int | None]
    terms: list[np.ndarray]
    repeats: list[np.ndarray]
    vocabulary: np.ndarray

    @classmethod
    def build(cls, ids: list[int | None], texts: list[str | None]) -> Items:
        words, bounds = word_hashes(*utf8(pa.array(texts, pa.string())))
        own = {i: n for n, i in enumerate(dict.fromkeys(ids))}
        item = np.repeat(np.array([own[i] for i in ids], np.int64), np.diff(bounds))
        vocabulary, number = np.unique(words, return_inverse=True)
        terms, item, repeats = counted(number.reshape(-1), item)
        cuts = np.searchsorted(item, np.arange(1, len(own)))
        return cls(list(own), np.split(terms, cuts), np.split(repeats, cuts), vocabulary)


def _item_parts(items: DataFrame, item: str, text: str) -> Iterator[Items]:
    """The items in parts small enough to broadcast; equal rows count once."""
    rows = items.select(F.col(item).cast("long").alias("item"), F.col(text).alias("text")).distinct()
    parts = -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES) or 1
    for number in range(parts):
        part = rows.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == number).orderBy("item", "text").collect()
        yield Items.build([r["item"] for r in part], [r["text"] for r in part])


def _restricted(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Documents that have terms: key, their number of terms n, and which of the vocabulary they have how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def restrict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, bounds = word_hashes(*utf8(part.column("text")))
                n, doc = np.diff(bounds), np.repeat(np.arange(len(part)), np.diff(bounds))
                at = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
                has = known[at] == words if len(known) else np.zeros(len(words), bool)
                terms, doc, times = counted(at[has], doc[has])
                cut = np.searchsorted(doc, np.arange(len(part) + 1))
                terms, times = terms.astype("<i4"), np.minimum(times, 2**31 - 1).astype("<i4")
                kept = np.flatnonzero(n)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(kept)), pa.array(n[kept]),
                     pa.array([terms[cut[i] : cut[i + 1]].tobytes() for i in kept], pa.binary()),
                     pa.array([times[cut[i] : cut[i + 1]].tobytes() for i in kept], pa.binary())],
                    ["key", "n", "terms", "times"],
                )

    return docs.mapInArrow(restrict, "key long, n long, terms binary, times binary")


def _documents_with(vectors: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<i4"), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "documents"])

    rows = vectors.select("terms").mapInArrow(count, "term long, documents long")
    rows = rows.groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    found = np.zeros(size, np.int64)
    found[rows.column("term").to_numpy()] = rows.column("documents").to_numpy()
    return found


def term_score(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """A term's share in a document's score, by its occurrences there and the document's length norm."""
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


class DocumentTree:
    """Documents under the shared paths of their terms, which are numbered by descending frequency.

    ``doc``, ``terms`` and ``times`` list each document's terms in ascending order.
    """

    def __init__(self, keys: np.ndarray, norms: np.ndarray, doc: np.ndarray, terms: np.ndarray, times: np.ndarray, size: int):
        within = np.arange(len(doc)) - np.searchsorted(doc, np.arange(len(keys)))[doc]
        paths = np.full((len(keys), PATH_TERMS), -1, np.int32)
        head = within < PATH_TERMS
        paths[doc[head], within[head]] = terms[head]
        order = np.lexsort(paths.T[::-1])
        paths = paths[order]
        self.keys, self.norms = keys[order], norms[order]
        differs = np.column_stack((paths[1:] != paths[:-1], np.ones(len(paths) - 1, bool)))
        # How many terms each document's path shares with the one before.
        self._shared = np.append(0, differs.argmax(axis=1))
        self.spans: list[tuple[int, int]] = [(0, len(keys))]
        self.children: list[np.ndarray] = []
        while len(self.children) < len(self.spans):
            cuts = self._branches(*self.spans[len(self.children)])
            self.children.append(np.arange(len(self.spans), len(self.spans) + len(cuts) - 1))
            self.spans += zip(cuts[:-1], cuts[1:], strict=True)

        leaves = sorted((span, node) for node, span in enumerate(self.spans) if not len(self.children[node]))
        place = np.argsort(order)[doc]
        leaf = np.searchsorted([span[0] for span, _ in leaves], place, "right") - 1
        by_term = np.lexsort((place, terms, leaf))
        self._doc, self._terms, self._times = place[by_term], terms[by_term], times[by_term]
        cuts = np.searchsorted(leaf[by_term], np.arange(len(leaves) + 1))
        self._postings = {node: (cuts[i], cuts[i + 1]) for i, (_, node) in enumerate(leaves)}
        self.most = np.zeros((len(self.spans), size), np.int32)
        np.maximum.at(self.most, (np.array([node for _, node in leaves])[leaf], terms), times.astype(np.int32))
        self.least_norm = np.array([self.norms[start:end].min() for start, end in self.spans])
        for node in reversed(range(len(self.spans))):
            if len(self.children[node]):
                self.most[node] = self.most[self.children[node]].max(axis=0)

    def _branches(self, start: int, end: int) -> list[int]:
        """Where the subtree of these documents divides; small neighbouring branches stay together."""
        inner = self._shared[start + 1 : end]
        if end - start <= LEAF_DOCUMENTS or inner.min() == PATH_TERMS:
            return [start]
        ends = [*(np.flatnonzero(inner == inner.min()) + start + 1), end]
        cuts = [start]
        for before, after in zip([start, *ends], ends, strict=False):
            if before > cuts[-1] and after - cuts[-1] > LEAF_DOCUMENTS:
                cuts.append(int(before))
        return [*cuts, end]

    def _bounds(self, nodes: np.ndarray, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """No document beneath a node scores more than this."""
        return term_score(self.most[np.ix_(nodes, terms)].astype(np.int64), self.least_norm[nodes][:, None]) @ weights

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best keys and scores among ``best`` and these documents, highest first; ties go to smaller keys."""
        waiting = [(int(self._bounds(np.zeros(1, int), terms, weights)[0]), 0)]
        while waiting:
            bound, node = waiting.pop()
            if bound == 0 or (len(best[0]) == k and bound < best[1][-1]):
                continue
            if len(self.children[node]):
                below = self.children[node]
                bounds = self._bounds(below, terms, weights)
                waiting += ((int(bounds[i]), int(below[i])) for i in np.argsort(bounds, kind="stable"))
            else:
                best = self._with_leaf(node, terms, weights, best, k)
        return best

    def _with_leaf(self, node: int, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` after scoring every document of a leaf."""
        (start, end), (low, high) = self.spans[node], self._postings[node]
        first = np.searchsorted(self._terms[low:high], terms) + low
        many = np.searchsorted(self._terms[low:high], terms, "right") + low - first
        at = np.arange(many.sum()) + np.repeat(first - np.cumsum(many) + many, many)
        doc = self._doc[at]
        scores = np.zeros(end - start, np.int64)
        np.add.at(scores, doc - start, np.repeat(weights, many) * term_score(self._times[at], self.norms[doc]))
        found = np.flatnonzero(scores >= (best[1][-1] if len(best[0]) == k else 1))
        keys, scores = np.append(best[0], self.keys[start + found]), np.append(best[1], scores[found])
        order = np.lexsort((keys, -scores))[:k]
        return keys[order], scores[order]


def _best_of_part(docs: DataFrame, items: Items, k: int) -> DataFrame:
    """Short lists of the best documents for each item, one from each task: item, key, score, list."""
    folder, size = work_folder(docs.sparkSession, "terms"), len(items.vocabulary)
    _restricted(docs, items.vocabulary).write.parquet(folder)
    vectors = docs.sparkSession.read.parquet(folder)
    corpus = vectors.agg(F.count(F.lit(1)), F.sum("n")).first()
    documents, length = corpus[0], corpus[1] or 1
    held = _documents_with(vectors, size)
    order = np.argsort(-held, kind="stable")
    rank = np.argsort(order)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    wanted = [(rank[t], weight[t] * r) for t, r in zip(items.terms, items.repeats, strict=True)]
    shared = docs.sparkSession.sparkContext.broadcast((items.ids, wanted, rank))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, wanted, rank = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]
        waiting, terms = [], 0

        def plant() -> None:
            rows = pa.Table.from_batches(waiting)
            terms, times = (
                [np.frombuffer(b, "<i4") for b in rows.column(c).to_pylist()] for c in ("terms", "times")
            )
            doc = np.repeat(np.arange(len(rows)), [len(t) for t in terms])
            terms, times = rank[np.concatenate(terms)], np.concatenate(times).astype(np.int64)
            by_rank = np.lexsort((terms, doc))
            norms = 75 + 25 * rows.column("n").to_numpy() * documents // length
            tree = DocumentTree(rows.column("key").to_numpy(), norms, doc, terms[by_rank], times[by_rank], size)
            for i, (own, weights) in enumerate(wanted):
                best[i] = tree.search(own, weights, best[i], k)

        for batch in batches:
            waiting.append(batch)
            terms += sum(map(len, batch.column("terms").to_pylist())) // 4
            if terms >= TREE_TERMS or sum(map(len, waiting)) >= TREE_DOCUMENTS:
                plant()
                waiting, terms = [], 0
        if terms:
            plant()
        item = [i for i, own in zip(ids, best, strict=True) for _ in own[0]]
        found = [np.concatenate([own[c] for own in best]) if best else np.zeros(0, np.int64) for c in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), *map(pa.array, found)], ["item", "key", "score"])

    matching = vectors.where(F.col("key").isNotNull() & (F.octet_length("terms") > 0))
    return matching.mapInArrow(search, "item long, key long, score long").withColumn("list", F.spark_partition_id())


def rank_documents(
    docs: DataFrame, items: DataFrame, k: int = BEST, text: str = "text", key: str = "doc_id",
    item_text: str = "text", item: str = "item_id",
) -> DataFrame:
    """Each item's k highest-scoring documents: item, rank (from 1), key, score.

    A term is a run of ASCII letters, digits and non-ASCII characters; A to Z
    count in lower case. A document scores for every term of the item, repeats
    included: more for terms that few documents have and that it has often,
    less if it is long. Documents that score 0 are left out; ties go to the
    smaller key.

    Keys and ids are whole numbers. NULL and wordless texts match nothing, on
    either side. Documents without a key count in the corpus figures but are
    not ranked; repeated documents are ranked each. Equal items count once;
    different texts of one item are searched as one, and so are those without
    an id. Empty tables give an empty result. Other columns are ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    lists = None
    for part in _item_parts(items, item, item_text):
        found = _best_of_part(rows, part, k)
        lists = found if lists is None else lists.unionByName(found)
    best_first = [F.desc("score"), F.asc("key")]
    # Many short lists merge in two steps, so that no task gets all lists of an item.
    for merged in (["item", F.floor(F.col("list") / MERGE_FAN_IN)], ["item"]):
        order = Window.partitionBy(*merged).orderBy(*best_first)
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return lists.select(F.col("item").alias(item), "rank", F.col("key").alias(key), "score")
