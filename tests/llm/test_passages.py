"""The longest passages that documents share with benchmark items equal those of a brute-force search."""

from __future__ import annotations

import numpy as np

from statemint.llm import decontaminate


def _longest(words: list[str], item: list[str], window: int) -> set[tuple[int, int, int]]:
    """Start, end and first place in the item of all shared passages that no longer one holds."""
    places = {}
    for start in range(len(words)):
        for end in range(start + window, len(words) + 1):
            place = next((p for p in range(len(item) - (end - start) + 1) if item[p : p + end - start] == words[start:end]), None)
            if place is None:
                break
            places[start, end] = place
    return {(s, e, p) for (s, e), p in places.items() if not any(a <= s and e <= b and (a, b) != (s, e) for a, b in places)}


def test_passages_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "PLACE_PAIRS", 50)
    rng = np.random.default_rng(5)

    def repetitive(n: int) -> list[str]:
        blocks = [["a"] * 12, list("abcdefghijkl"), list("mnopqrstuvwx"), ["y", "z"] * 6]
        return [w for b in rng.integers(0, 4, n) for w in blocks[b][: rng.integers(3, 13)]]

    items = {"short": ["q", "r"], **{f"i{k}": repetitive(5) for k in range(6)}}
    texts = [repetitive(8) + ["q", "r"] * (k % 2) for k in range(12)] + [[], ["q"]]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string").coalesce(2)
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in items.items()], "item_id string, text string")
    found = decontaminate.find_benchmark_text(docs, benchmark).collect()
    assert len(found) == len(texts)
    for row in found:
        want = {(k, *m) for k, t in items.items() for m in _longest(texts[row.doc_id], t, min(10, len(t)))}
        assert {(p["item"], p.start, p.end, p.place) for p in row.passages} == want and len(row.passages) == len(want)
    assert sum(len(row.passages) for row in found) > 20
