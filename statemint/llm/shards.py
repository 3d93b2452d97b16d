"""Sharding along a Hilbert curve.

Several metadata dimensions are quantised to a grid, and rows are ordered by
the index of their cell on a Hilbert curve through it. Neighbours on the curve
are neighbours in every dimension, so a run of rows covers a small box and a
filter on any of the dimensions can skip most shards. Only DataFrame
functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statemint.operators.numbering import number_rows

CELL_BITS = 5


def magnitude_cell(value: Column, bits: int = CELL_BITS) -> Column:
    """A number's cell by its magnitude: two cells for each doubling; NULL and values below 1 go to cell 0."""
    cell = F.floor(2 * F.log2(F.greatest(value.cast("double"), F.lit(1.0))))
    return F.least(F.coalesce(cell, F.lit(0)), F.lit((1 << bits) - 1)).cast("long")


def category_cell(value: Column, bits: int = CELL_BITS) -> Column:
    """A label's cell: equal labels share one, which a filter on equality needs; NULL goes to cell 0."""
    return F.coalesce(F.pmod(F.crc32(value.cast("string")), F.lit(1 << bits)), F.lit(0)).cast("long")


def hilbert_index(cells: Sequence[Column], bits: int = CELL_BITS) -> Column:
    """The position of a grid cell on the Hilbert curve; each cell number needs ``bits`` bits.

    Works down from the highest bit. One bit of each dimension names the
    orthant; ``entry`` and ``axis`` say how the curve is turned within it.
    """
    n = len(cells)
    orthants = range(1 << n)
    gray = [i ^ (i >> 1) for i in orthants]
    entries = [0 if i == 0 else gray[2 * ((i - 1) // 2)] for i in orthants]

    def low_ones(i: int) -> int:
        return (~i & (i + 1)).bit_length() - 1

    turns = [0 if i == 0 else low_ones(i - 1 if i % 2 == 0 else i) % n for i in orthants]

    def turn(value: int, by: int) -> int:
        return ((value << by) | (value >> (n - by))) & ((1 << n) - 1)

    # By entry, axis and orthant: the step on the curve, the next entry and the next axis.
    step, entry, axis = [], [], []
    for e in orthants:
        for d in range(n):
            for orthant in orthants:
                i = gray.index(turn(orthant ^ e, (n - (d + 1)) % n))
                step.append(i)
                entry.append(e ^ turn(entries[i], (d + 1) % n))
                axis.append((d + turns[i] + 1) % n)
    tables = [F.array(*(F.lit(v) for v in t)) for t in (step, entry, axis)]

    def down(state: Column, level: Column) -> Column:
        orthant = sum(
            (F.call_function("shiftright", cell, level).cast("int").bitwiseAND(F.lit(1)) * (1 << k) for k, cell in enumerate(cells)),
            F.lit(0),
        )
        at = (state["entry"] * n + state["axis"]) * (1 << n) + orthant
        return F.struct(
            (state["index"] * (1 << n) + F.get(tables[0], at)).cast("long").alias("index"),
            F.get(tables[1], at).alias("entry"),
            F.get(tables[2], at).alias("axis"),
        )

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("entry"), F.lit(0).alias("axis"))
    levels = F.array(*(F.lit(b) for b in reversed(range(bits))))
    return F.aggregate(levels, start, down)["index"]


def assign_shards(rows: DataFrame, cells: Sequence[Column], key: str, shards: int, bits: int = CELL_BITS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in the shard, from 0) to the rows.

    Rows are ordered by their cells' place on the curve, then by ``key``, and
    the order is cut into ``shards`` runs whose row counts are at most one
    apart, however many rows share a cell. NULL keys come first. Rows with
    equal cells and keys take neighbouring places in no fixed order. Columns
    of the input named ``shard`` or ``slot`` are replaced. An empty table
    gives an empty result.
    """
    placed = rows.withColumn("_curve", hilbert_index(cells, bits))
    numbered = number_rows(placed, [], ["_curve", key], name="_place", total="_rows")
    # Whole-number division: shard s starts at place s * rows / shards.
    numbered = numbered.withColumn("_shard", F.expr(f"(_place * {shards} - 1) div _rows"))
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    return numbered.select(
        *kept, F.col("_shard").cast("int").alias("shard"), F.expr(f"_place - 1 - (_shard * _rows) div {shards}").alias("slot")
    )
