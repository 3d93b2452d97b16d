"""What customers see: the text of PDF statements, read back from the published files."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statemint.config import work_folder
from statemint.plans import customer_jobs as _customers
from statemint.plans import sql as Q
from statemint.plans.fulfil import fulfil_requests
from statemint.sources.pdf_text import read_pages
from statemint.sources.schemas import REQUEST_KEY
from statemint.sources.tables import Tables

# The moment printed on documents that are only made to be checked, so that they come out the same each time.
CHECK_TIME = _dt.datetime(2025, 2, 1, tzinfo=_dt.timezone.utc)


def printed_text(files: DataFrame) -> DataFrame:
    """Every printed row of the PDF statements at ``FILE``: request key, ``PAGE``, ``ROW_NO`` and ``TEXT``.

    Cells are whole, with single spaces, and joined by tabs. The job fails if a
    page does not carry the requester's ``NIP`` as its watermark.
    """
    rows = read_pages(files.select(*REQUEST_KEY, "FILE"))
    marked = F.col("WATERMARK").eqNullSafe(F.col("NIP").cast("string"))
    unmarked = F.raise_error(F.format_string("page %d of %s lacks its watermark", "PAGE", "FILE"))
    pages = rows.withColumn("ROWS", F.when(marked, F.col("ROWS")).otherwise(unmarked.cast("array<array<string>>")))
    cells = F.transform("CELLS", lambda cell: F.trim(F.regexp_replace(cell, r"[ \t\r\n]+", " ")))
    return pages.select(*REQUEST_KEY, "PAGE", F.posexplode("ROWS").alias("AT", "CELLS")).select(
        *REQUEST_KEY, "PAGE", (F.col("AT") + 1).alias("ROW_NO"), F.array_join(cells, "\t").alias("TEXT")
    )


def statement_pdf_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of the PDF statements of all pending requests, published to a folder of their own for this check."""
    folder = work_folder(spark, "printed")
    run = fulfil_requests(spark, Tables(spark, tables_dir), folder, CHECK_TIME, formats=("PDF",))
    return printed_text(run.manifest.select(*REQUEST_KEY, F.concat(F.lit(f"{folder}/"), "NAME").alias("FILE")))


def _cell(value: str) -> str:
    return f"trim(regexp_replace(coalesce(CAST({value} AS VARCHAR), ''), '[ \\t\\r\\n]+', ' ', 'g'))"


def _row(*cells: str) -> str:
    return " || chr(9) || ".join(map(_cell, cells))


_HEADINGS = "'NO', 'NOMOR REKENING', 'TANGGAL TRANSAKSI', 'JAM TRANSAKSI', 'DESKRIPSI TRANSAKSI', 'JENIS TRANSAKSI', 'NOMINAL'"
_LINE = _row("NO", "TRACCT", Q.iso("TRDATE"), Q.hhmmss("TRTIME"), "TRREMK", Q.sign("GLSIGN"), Q.amount("AMT"))
# The expected result, laid out from the tables.
STATEMENT_PDF_TEXT_SQL = f"""
WITH wanted AS (
  SELECT JOB_ID, NIP, LINES, CASE WHEN LINES <= 25 THEN 1 ELSE 2 + (LINES - 26) // 40 END AS PAGES
  FROM {Q.REQUEST_OUTCOMES} WHERE JOB_STATUS = 'SUBMITTED' AND OUTCOME = 'COMPLETED' AND FORMAT = 'PDF'),
lines AS (
  SELECT JOB_ID, NIP, CASE WHEN NO <= 25 THEN 1 ELSE 2 + (NO - 26) // 40 END AS PAGE,
    CASE WHEN NO <= 25 THEN 5 + NO ELSE 2 + (NO - 26) % 40 END AS ROW_NO, {_LINE} AS TEXT
  FROM {Q.REQUEST_LINES} JOIN wanted USING (JOB_ID, NIP)),
blocks AS (SELECT * FROM ({_customers.STATEMENT_HEADERS_SQL}) JOIN wanted USING (JOB_ID, NIP)),
printed AS (
  SELECT * FROM lines
  UNION ALL SELECT JOB_ID, NIP, 1, 1, 'INFORMASI NASABAH' FROM wanted
  UNION ALL SELECT JOB_ID, NIP, 1, 2, {_row("'NAMA LENGKAP: ' || NAMA_LENGKAP", "'ALAMAT: ' || ALAMAT")} FROM blocks
  UNION ALL SELECT JOB_ID, NIP, 1, 3, {_row("'TANGGAL LAHIR: ' || TANGGAL_LAHIR", "'JENIS PEKERJAAN: ' || JENIS_PEKERJAAN")} FROM blocks
  UNION ALL SELECT JOB_ID, NIP, 1, 4, 'MUTASI TRANSAKSI' FROM wanted
  UNION ALL SELECT JOB_ID, NIP, page, CASE WHEN page = 1 THEN 5 ELSE 1 END, concat_ws(chr(9), {_HEADINGS})
    FROM wanted, LATERAL (SELECT unnest(range(1, PAGES + 1)) AS page))
SELECT JOB_ID, NIP, CAST(PAGE AS INTEGER) AS PAGE, CAST(ROW_NO AS INTEGER) AS ROW_NO, TEXT FROM printed
UNION ALL
SELECT JOB_ID, NIP, CAST(PAGES AS INTEGER),
  CAST(1 + CASE WHEN LINES <= 25 THEN 5 + LINES ELSE 2 + (LINES - 26) % 40 END AS INTEGER), 'Generated: 2025-02-01 00:00:00'
FROM wanted
"""
