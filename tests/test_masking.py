"""The masked copy keeps rows, joins and shapes, and no real name or number."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from statemint.plans import masking
from statemint.sources.scan import scan_customers
from statemint.sources.tables import Tables


def _linked(before: list, after: list) -> dict:
    """Each value's pseudonym, from rows in the same order; fails if one has several or shares one."""
    pairs = {(b, a) for b, a in zip(before, after, strict=True)}
    assert len({b for b, _ in pairs}) == len({a for _, a in pairs}) == len(pairs)
    return dict(pairs)


def test_text_keeps_its_shape(spark):
    rows = spark.createDataFrame([("Jl. Mawar 12\t",), ("é٣ 𝐀-Ⅷ½_",), ("",), (None,)], "t string")
    assert [r[0] for r in rows.select(masking.masked_text("t")).collect()] == ["xx. xxxxx 00\t", "x0 x-Ⅷ½_", "", None]


def test_taken_numbers_are_drawn_again(spark, monkeypatch):
    # Made for the test: the first draw leaves 3 numbers for 40 values, some of them values themselves.
    def drawn(value, secret, attempt):
        return F.crc32(F.concat(F.lit(str(attempt)), F.col(value))) % (3 if attempt == 0 else 1000)

    monkeypatch.setattr(masking, "_drawn", drawn)
    values = spark.createDataFrame([(i,) for i in [*range(40), 7, None]], "v long")
    found = masking.pseudonyms(values, "s").collect()
    assert {r.ORIGINAL for r in found} == {str(i) for i in range(40)} and len(found) == 40
    assert len({r.PSEUDONYM for r in found}) == 40 and not {r.PSEUDONYM for r in found} & {str(i) for i in range(40)}


def test_copy_of_small_tables(spark, odd, tmp_path):
    source = Tables(spark, odd)
    # Rows are told apart by their place, which the copy of one small file keeps.
    customers = scan_customers(spark, source.path("demography"))
    tables = {"ledger": source.ledger, "accounts": source.accounts, "demography": customers, "requests": source.requests}
    before = {name: rows.coalesce(1).collect() for name, rows in tables.items()}
    marked = [spark.createDataFrame(before[name], tables[name].schema).coalesce(1) for name in tables]
    after = {name: rows.collect() for name, rows in masking.masked_tables(*marked, "secret").items()}
    account = {}
    for name, column in (("ledger", "TRACCT"), ("accounts", "ACCTNO"), ("requests", "ACCTNO")):
        assert len(before[name]) == len(after[name])
        for old, new in _linked([r[column] for r in before[name]], [r[column] for r in after[name]]).items():
            assert account.setdefault(old, new) == new
    real = {v for v in account if v is not None}
    assert account.get(None) is None and not real & set(account.values())
    assert all(len(str(account[v])) == 15 for v in real)

    customer = _linked([r.CIFNO for r in before["demography"]], [r.CIFNO for r in after["demography"]])
    assert all(customer.get(b.CIFNO, a.CIFNO) == a.CIFNO for b, a in zip(before["accounts"], after["accounts"], strict=True))
    staff = _linked([r.NIP for r in before["requests"]], [r.NIP for r in after["requests"]])
    assert not set(staff) & set(staff.values())

    names = {str(v): str(new) for v, new in account.items() if v is not None}
    kept = [c for c in source.ledger.columns if c not in ("TRACCT", "EFTACC", "TRREMK", "TRUSER")]
    for old, new in zip(before["ledger"], after["ledger"], strict=True):
        assert all(old[c] == new[c] for c in kept)
        assert old.EFTACC is None or old.EFTACC not in names or new.EFTACC == names[old.EFTACC]
        assert old.TRREMK is None or len(old.TRREMK) == len(new.TRREMK)
    for row in after["demography"]:
        assert row.TANGGAL_LAHIR is None or (row.TANGGAL_LAHIR.month, row.TANGGAL_LAHIR.day) == (1, 1)


def test_job_returns_every_ledger_row_with_its_owner(spark, odd):
    rows, source = masking.masked_bank_copy_job(spark, odd).collect(), Tables(spark, odd)
    owners = {r.ACCTNO: r.CIFNO for r in source.accounts.collect()}
    ledger = source.ledger.collect()
    assert Counter((r.TRDATE, r.TRTIME, r.SEQ_NUMB, r.AMT) for r in rows) == Counter((r.TRDATE, r.TRTIME, r.SEQ_NUMB, r.AMT) for r in ledger)
    assert sum(r.CIFNO is None for r in rows) == sum(owners.get(r.TRACCT) is None for r in ledger)
