"""Approximate and random jobs checked by their laws rather than exact rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from statemint.operators.statements import statement_line_counts, statement_size_estimate
from statemint.operators.synthetic import generate_transactions
from statemint.sources.tables import Tables


def test_size_estimate_within_bound(spark, sf001):
    t = Tables(spark, sf001)
    est = statement_size_estimate(t.ledger, t.requests)
    exact = statement_line_counts(t.ledger, t.requests)
    rows = est.join(exact, ["JOB_ID", "NIP"]).collect()
    assert rows, "pending requests with valid bounds exist"
    for r in rows:
        assert r.EST_LINES >= 0
        assert abs(r.EST_LINES - r.LINES) <= max(10, 0.1 * r.LINES)


def test_synthetic_ledger_is_reproducible_and_lawful(spark, sf001):
    accounts = Tables(spark, sf001).accounts
    as_of = dt.date(2025, 1, 15)
    a = generate_transactions(spark, 2000, accounts, as_of, seed=7)
    b = generate_transactions(spark, 2000, accounts.repartition(5), as_of, seed=7)
    c = generate_transactions(spark, 2000, accounts, as_of, seed=8)
    assert sorted(a.collect()) == sorted(b.collect())
    assert sorted(a.collect()) != sorted(c.collect())
    first = dt.date(2024, 12, 17)
    lo, hi = first.year * 1000 + first.timetuple().tm_yday, 2025015
    bad = a.where(
        ~F.col("TRDATE").between(lo, 2024366) & ~F.col("TRDATE").between(2025001, hi)
        | (F.floor(F.col("TRTIME") / 10000) > 23) | ((F.floor(F.col("TRTIME") / 100) % 100) > 59) | ((F.col("TRTIME") % 100) > 59)
        | ~F.col("AMT").between(1000, 100000) | ~F.col("GLSIGN").isin("Db", "Cr")
        | (F.col("DEBIT") + F.col("KREDIT") != F.col("AMT")) | (F.col("TREFFD") != F.col("TRDATE"))
        | (F.length("TRREMK") != 16) | F.col("TRDAT6").isNotNull()
    )
    assert bad.count() == 0
    assert a.select("SEQ_NUMB").distinct().count() == 2000
    assert a.join(accounts, a.TRACCT == accounts.ACCTNO, "left_anti").count() == 0
