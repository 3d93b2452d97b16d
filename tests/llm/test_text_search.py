"""Ranked search, repeated lines and spelling variants on small made-up rows, against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from statemint.llm import lines, queries, ranking, spelling

DOCS = "doc_id long, text string, n long, word string, `key` int, terms string"


def documents(spark, texts, first=0):
    """Documents numbered from ``first``, with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 7, "x", 1, "y") for i, t in enumerate(texts, first)], DOCS)


# --- ranked search -----------------------------------------------------------


def plain_ranking(docs, items, k):
    """Every document scored for every item, one term after another."""
    terms = {d: Counter(re.findall(r"[0-9a-z\x80-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for d, t in docs}
    terms = {d: c for d, c in terms.items() if c}
    length, held = sum(sum(c.values()) for c in terms.values()), Counter(t for c in terms.values() for t in c)
    rows = []
    for item, text in items:
        scores = Counter()
        for term in re.findall(r"[0-9a-z\x80-\U0010FFFF]+", (text or "").lower()):
            weight = math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * held[term] + 1)))
            for d, own in terms.items():
                norm = 75 + 25 * sum(own.values()) * len(terms) // length
                scores[d] += weight * (10**9 * own[term] // (1000 * own[term] + 12 * norm))
        best = sorted((-score, d) for d, score in scores.items() if score > 0)[:k]
        rows += [(item, rank, d, -score) for rank, (score, d) in enumerate(best, 1)]
    return rows


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    weights = [1 / (i + 1) for i in range(60)]
    texts = [" ".join(rng.choices(words, weights, k=rng.randint(0, 40))) for _ in range(400)]
    texts += [texts[7]] * 30 + [None, "", "?!", "Été W1 w1-w2\tW59"]
    items = [(1, "w1 w2 w59 w59 été"), (2, "nowhere"), (3, None), (4, " ".join(words)), (5, "w0")]
    docs = documents(spark, texts).repartition(3)
    wanted = plain_ranking(list(enumerate(texts)), items, 20)
    benchmark = spark.createDataFrame(items + items[:1], "item_id long, text string")
    for leaf in (512, 4):  # with one leaf, and with trees of many branches
        monkeypatch.setattr(ranking, "LEAF_DOCUMENTS", leaf)
        got = ranking.rank_documents(docs, benchmark)
        assert sorted(map(tuple, got.collect())) == sorted(wanted)


def test_a_tree_divides_and_bounds_hold():
    import numpy as np

    rng = np.random.default_rng(1)
    doc, terms = np.nonzero(rng.random((3000, 40)) < np.linspace(0.9, 0.02, 40))
    times = rng.integers(1, 9, len(doc))
    norms = rng.integers(75, 200, 3000)
    tree = ranking.DocumentTree(np.arange(3000), norms, doc, terms, times, 40)
    assert len(tree.spans) > 5 and all(len(c) != 1 for c in tree.children)
    leaves = [s for s, c in zip(tree.spans, tree.children, strict=True) if not len(c)]
    assert sorted(x for s in leaves for x in range(*s)) == list(range(3000))
    scored = []
    tree._with_leaf = lambda node, *rest, whole=tree._with_leaf: scored.append(node) or whole(node, *rest)
    keys, scores = tree.search(np.array([39]), np.array([1000]), (np.zeros(0, int), np.zeros(0, int)), 3)
    exact = np.zeros(3000, int)
    exact[doc[terms == 39]] = 1000 * ranking.term_score(times[terms == 39], norms[doc[terms == 39]])
    assert keys.tolist() == np.lexsort((np.arange(3000), -exact))[:3].tolist() and scores.tolist() == exact[keys].tolist()
    assert len(scored) < len(leaves)


def test_ranking_of_empty_tables(spark):
    docs, items = documents(spark, ["a b"]), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranking.rank_documents(docs.where("false"), items).count() == 0
    assert ranking.rank_documents(docs, items.where("false")).count() == 0
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert ranking.rank_documents(unnamed, items).count() == 0


# --- repeated lines ----------------------------------------------------------

NOTICE = "All rights reserved by the company and its owners"


def test_repeated_lines_stay_in_the_largest_document(spark):
    texts = [f"own {i}\n  {NOTICE.upper() if i % 2 else NOTICE}\t\n\nend" for i in range(5)]
    texts += [None, "", "short\n" * 9, f"{NOTICE}É", "\n".join(["x" * 40] * 9)]
    got = {r.doc_id: r for r in lines.drop_repeated_lines(documents(spark, texts)).collect()}
    assert [got[i].text for i in range(4)] == [f"own {i}\n\nend" for i in range(4)]
    assert [got[i].text for i in range(4, 10)] == [t or "" for t in texts[4:]]
    assert [(got[i].n_lines, got[i].n_dropped) for i in (0, 4, 5, 6, 7, 9)] == [(4, 1), (4, 0), (1, 0), (1, 0), (10, 0), (9, 0)]


def test_repeated_lines_equal_a_plain_count(spark):
    rng = random.Random(9)
    pool = [" ".join(rng.choices(["Ähre", "beta", "GAMMA", "delta"], k=rng.randint(5, 12))) for _ in range(12)]
    texts = ["\n".join(rng.choices([*pool, ""], k=rng.randint(1, 9))) for _ in range(60)]

    def normal(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip())

    where = defaultdict(set)
    for i, text in enumerate(texts):
        for line in text.split("\n"):
            where[normal(line)].add(i)
    kept = [
        "\n".join(x for x in t.split("\n") if len(normal(x)) < 40 or len(where[normal(x)]) < 5 or max(where[normal(x)]) == i)
        for i, t in enumerate(texts)
    ]
    docs = documents(spark, texts)
    got = lines.drop_repeated_lines(docs.union(docs.where("doc_id < 9"))).distinct()
    assert [r.text for r in got.orderBy("doc_id").collect()] == kept
    assert sum(len(t) for t in kept) < sum(len(t) for t in texts)


def test_repeated_lines_without_keys_and_rows(spark):
    unnamed = documents(spark, [f"{i}\n{NOTICE}" for i in range(6)]).withColumn("doc_id", F.lit(None).cast("long"))
    assert lines.drop_repeated_lines(unnamed).agg(F.sum("n_dropped")).first()[0] == 0
    mixed = lines.drop_repeated_lines(unnamed.union(documents(spark, [NOTICE], first=3)))
    assert {r.doc_id: r.n_dropped for r in mixed.collect()} == {None: 1, 3: 0}
    assert lines.drop_repeated_lines(unnamed.where("false")).count() == 0
    long = "\n".join([NOTICE] + [f"line {i}" for i in range(200_000)])
    rows = lines.drop_repeated_lines(documents(spark, [long] + [NOTICE + f"\n{i}" for i in range(5)])).where("doc_id = 0")
    assert rows.first().text == long[len(NOTICE) + 1 :]


# --- spelling variants -------------------------------------------------------


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("blocks", [1 << 22, 50])
def test_near_words_equal_comparing_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(spelling, "BROADCAST_BLOCKS", blocks)  # few blocks: several passes
    rng = random.Random(4)
    words = {"".join(rng.choices("abÿ", k=rng.randint(1, 7))): rng.choice([2, 5, 40, 900]) for _ in range(500)}
    table = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    near = {w: {v for v in words if one_apart(w, v)} for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 10 * n:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_spellings(table).collect()}
    assert got == {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert any(root(w) != f for w, f in form.items())


def test_words_are_whole_runs_of_letters(spark):
    texts = ["Strasse STRASSE strasse_ xStrassex", None, "", "ÀRGERLICH àrgerlich Àrgerlich", "short short", "a" * 3_000_000, "a" * 3_000_000]
    got = {r.word: r.n for r in spelling.count_words(documents(spark, texts)).collect()}
    assert got == {"strasse": 3, "Àrgerlich": 2, "a" * 3_000_000: 2}
    assert spelling.group_spellings(spelling.count_words(documents(spark, texts).where("false"))).count() == 0


# --- queries -----------------------------------------------------------------


def test_queries_return_their_columns(spark, odd):
    ranked = queries.ranked_documents(spark, odd)
    assert ranked.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    kept = queries.documents_without_repeated_lines(spark, odd)
    assert kept.dtypes == [("doc_id", "bigint"), ("n_lines", "bigint"), ("n_dropped", "bigint"), ("kept_sha256", "string")]
    assert kept.count() == spark.read.parquet(f"{odd}/documents.parquet").count()
