"""Text of published PDF statements, read back from the files page by page.

A document's cross-reference has a part for each run of its pages. One task
follows the parts from the end of a file and lists the runs; the runs are then
dealt out, so many tasks read a large document at once and none holds more than
a page of it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statemint.session import ship_package
from statemint.sources.files import file_system

_OBJECT = re.compile(rb"\d+ 0 obj\s*<<(.*?)>>\s*(?:stream\r?\n|endobj)", re.S)
# Marks, whole texts and shown texts of a content stream. A shown text may hold anything, so it is matched as a whole.
_TEXT = re.compile(
    rb"/(TR|TD) BMC|/Span << /ActualText <FEFF([0-9A-F]*)> >> BDC|(EMC)|\(((?:[^\\()]|\\.)*)\) Tj|<([0-9A-F]*)> Tj", re.S
)


class PdfFile:
    """Objects of an open PDF file, found by the file's cross-reference."""

    def __init__(self, source):
        self._source, self._size = source, source.size()

    def _at(self, offset: int) -> tuple[bytes, bytes]:
        """An object's dictionary and stream."""
        length = 4096
        while True:
            data = self._source.read_at(min(length, self._size - offset), offset)
            found = _OBJECT.match(data)
            if found:
                break
            if length >= self._size - offset:
                raise ValueError(f"no PDF object at byte {offset}")
            length *= 4
        entries = found.group(1)
        size = re.search(rb"/Length (\d+)", entries)
        if not found.group().endswith(b"\n") or not size:
            return entries, b""
        stream = self._source.read_at(int(size.group(1)), offset + found.end())
        return entries, zlib.decompress(stream) if b"/FlateDecode" in entries else stream

    def last_places(self) -> int:
        """Where the last part of the cross-reference lies."""
        end = self._source.read_at(min(64, self._size), max(0, self._size - 64))
        return int(re.search(rb"startxref\s+(\d+)\s+%%EOF", end).group(1))

    def places(self, offset: int) -> tuple[dict[int, int], int | None]:
        """The objects that a part of the cross-reference lists, and where the part before it lies."""
        entries, rows = self._at(offset)
        runs = [int(n) for n in re.search(rb"/Index \[([\d ]*)\]", entries).group(1).split()]
        numbers = [n for start, count in zip(runs[::2], runs[1::2], strict=True) for n in range(start, start + count)]
        found = {n: int.from_bytes(rows[10 * i + 1 : 10 * i + 9]) for i, n in enumerate(numbers) if rows[10 * i] == 1}
        previous = re.search(rb"/Prev (\d+)", entries)
        return found, previous and int(previous.group(1))

    def get(self, number: int, places: dict[int, int]) -> tuple[bytes, bytes]:
        return self._at(places[number])


def _references(entries: bytes, name: bytes) -> list[int]:
    """The numbers of the objects that a dictionary entry refers to."""
    found = re.search(rb"/" + name + rb" (?:\[([^\]]*)\]|(\d+ 0 R))", entries)
    return [int(n) for n in re.findall(rb"(\d+) 0 R", found.group(1) or found.group(2) or b"")] if found else []


def page_runs(file: PdfFile) -> list[tuple[int, int, int, int]]:
    """Each run of pages: its first page, its branch of the page tree, and where its own and the first part of the cross-reference lie."""
    parts, at = [], file.last_places()
    while at is not None:
        found, previous = file.places(at)
        parts.append((at, found))
        at = previous
    lying = {number: (at, found) for at, found in reversed(parts) for number in found}
    root = file.get(*_references(file.get(1, lying[1][1])[0], b"Pages"), lying[2][1])[0]
    runs, page = [], 1
    for branch in _references(root, b"Kids"):
        at, places = lying[branch]
        runs.append((page, branch, at, parts[-1][0]))
        page += int(re.search(rb"/Count (\d+)", file.get(branch, places)[0]).group(1))
    return runs


def printed_rows(content: bytes) -> list[list[str]]:
    """The rows of a page's content and their cells, whole where the page shows them shortened."""
    rows: list[list[str]] = []
    marks: list[str] = []
    for mark, whole, end, simple, wide in (m.groups() for m in _TEXT.finditer(content)):
        if mark or whole is not None:
            if mark == b"TR":
                rows.append([])
            elif mark:
                rows[-1].append("")
            marks.append((mark or b"Span").decode())
            text = None if mark else bytes.fromhex(whole.decode()).decode("utf-16-be")
        elif end:
            marks.pop()
            continue
        elif "Span" in marks:
            continue
        else:
            text = re.sub(rb"\\(.)", rb"\1", simple, flags=re.S).decode("latin-1") if wide is None else bytes.fromhex(wide.decode()).decode("utf-16-be")
        if text is None or not rows:
            continue
        if "TD" in marks:
            rows[-1][-1] += text
        else:
            rows[-1].append(text)
    return rows


def _watermark(file: PdfFile, page: bytes, fixed: dict[int, int]) -> str | None:
    """What the page's watermark says, if all of it is in place: a fill drawn on the page, and its tile's text."""
    pattern = re.search(rb"/Pattern << /(\w+) (\d+) 0 R", page)
    fills = [file.get(n, fixed)[1] for n in _references(page, b"Contents") if n in fixed]
    if not pattern or not any(b"/%s scn" % pattern.group(1) in fill and b" re f" in fill for fill in fills):
        return None
    tile = file.get(int(pattern.group(2)), fixed)[1]
    return "".join(text for row in printed_rows(b"/TR BMC " + tile) for text in row) or None


def read_pages(documents: DataFrame) -> DataFrame:
    """Rows printed on every page of the documents at ``FILE``: the other columns, PAGE, WATERMARK and ROWS.

    ``ROWS`` lists the page's rows from top to bottom, each a list of its cells.
    ``WATERMARK`` is NULL where a page lacks it.
    """
    ship_package(documents.sparkSession)
    names = documents.columns

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, path in enumerate(batch.column("FILE").to_pylist()):
                fs, own = file_system(path)
                with fs.open_input_file(own) as source:
                    runs = page_runs(PdfFile(source))
                row = batch.take(pa.array([i] * len(runs), pa.int64()))
                columns = [pa.array([run[k] for run in runs], pa.int64()) for k in range(4)]
                yield pa.RecordBatch.from_arrays([*row.columns, *columns], [*names, "PAGE", "BRANCH", "OWN", "FIXED"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, run in enumerate(batch.select(["FILE", "PAGE", "BRANCH", "OWN", "FIXED"]).to_pylist()):
                fs, own = file_system(run["FILE"])
                with fs.open_input_file(own) as source:
                    file = PdfFile(source)
                    places, fixed = file.places(run["OWN"])[0], file.places(run["FIXED"])[0]
                    branch = file.get(run["BRANCH"], places)[0]
                    for number, page in enumerate(_references(branch, b"Kids"), run["PAGE"]):
                        entries = file.get(page, places)[0]
                        content = b"\n".join(file.get(n, places)[1] for n in _references(entries, b"Contents") if n in places)
                        yield pa.RecordBatch.from_arrays(
                            [*batch.slice(i, 1).select(names).columns, pa.array([number], pa.int32()),
                             pa.array([_watermark(file, entries, fixed)], pa.string()),
                             pa.array([printed_rows(content)], pa.list_(pa.list_(pa.string())))],
                            [*names, "PAGE", "WATERMARK", "ROWS"],
                        )

    own = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in documents.schema)
    runs = documents.mapInArrow(list_runs, f"{own}, PAGE long, BRANCH long, OWN long, FIXED long")
    dealt = runs.repartition(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), "FILE", "PAGE")
    return dealt.mapInArrow(read, f"{own}, PAGE int, WATERMARK string, ROWS array<array<string>>")
