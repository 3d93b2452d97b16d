"""DuckDB SQL fragments for the expected-result queries of the jobs.

The expected-result queries are written independently of the Spark code, over
the stored tables registered as views under their own names, and the test
suite compares every job with its query.
"""

from __future__ import annotations


def ordinal(col: str) -> str:
    """``yyyyMMdd`` integer to ``yyyyDDD``; NULL unless a real 8-digit date."""
    parsed = f"try_strptime(CAST({col} AS VARCHAR), '%Y%m%d')"
    return (
        f"(CASE WHEN {col} BETWEEN 10000101 AND 99991231 AND {parsed} IS NOT NULL "
        f"THEN CAST(year({parsed}) * 1000 + dayofyear({parsed}) AS INTEGER) END)"
    )


def iso(col: str) -> str:
    """``yyyyDDD`` integer to ``yyyy-MM-dd`` text; NULL for impossible days."""
    y = f"({col} // 1000)"
    d = f"({col} % 1000)"
    days = f"(CASE WHEN ({y} % 4 = 0 AND {y} % 100 <> 0) OR {y} % 400 = 0 THEN 366 ELSE 365 END)"
    return (
        f"(CASE WHEN {y} BETWEEN 1000 AND 9999 AND {d} BETWEEN 1 AND {days} "
        f"THEN strftime(make_date(CAST({y} AS BIGINT), 1, 1) + CAST({d} - 1 AS INTEGER), '%Y-%m-%d') END)"
    )


def hhmmss(col: str) -> str:
    return f"printf('%02d:%02d:%02d', {col} // 10000, ({col} // 100) % 100, {col} % 100)"


def sign(col: str) -> str:
    return f"(CASE WHEN {col} = 'Db' THEN 'DEBIT' WHEN {col} = 'Cr' THEN 'CREDIT' ELSE {col} END)"


def amount(col: str) -> str:
    """``Rp. `` plus exact comma-grouped text with two decimals."""
    text = f"CAST(abs({col}) AS VARCHAR)"
    whole = f"split_part({text}, '.', 1)"
    cents = f"rpad(split_part({text}, '.', 2), 2, '0')"
    grouped = f"reverse(rtrim(regexp_replace(reverse({whole}), '(\\d{{3}})', '\\1,', 'g'), ','))"
    return (
        f"(CASE WHEN {col} IS NOT NULL THEN 'Rp. ' || (CASE WHEN {col} < 0 THEN '-' ELSE '' END) "
        f"|| {grouped} || '.' || {cents} END)"
    )


def address(a1: str = "ALAMAT_ID1", a2: str = "ALAMAT_ID2", a3: str = "ALAMAT_ID3") -> str:
    joined = f"concat_ws(' ', {a1}, {a2}, {a3})"
    stripped = f"regexp_replace({joined}, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')"
    return f"coalesce(nullif({stripped}, ''), '-')"


def dash(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), '-')"


def date_dash(col: str) -> str:
    return f"coalesce(strftime({col}, '%Y-%m-%d'), '-')"


def fmt(col: str = "TYPE") -> str:
    return f"upper(coalesce({col}, 'PDF'))"


def csv_field(expr: str) -> str:
    return (
        f"coalesce(CASE WHEN regexp_matches(CAST({expr} AS VARCHAR), '[,\"\\r\\n]') "
        f"THEN '\"' || replace(CAST({expr} AS VARCHAR), '\"', '\"\"') || '\"' "
        f"ELSE CAST({expr} AS VARCHAR) END, '')"
    )


# Distinct ledger rows (copies once) with only the statement's source columns.
LEDGER_ROWS = "(SELECT DISTINCT TRACCT, TRDATE, TRTIME, SEQ_NUMB, TRREMK, GLSIGN, AMT FROM ledger)"

# Every request joined to its lines: valid bounds only, numbered per request.
REQUEST_LINES = f"""
(SELECT r.JOB_ID, r.NIP, l.*,
        CAST(row_number() OVER (PARTITION BY r.JOB_ID, r.NIP ORDER BY l.TRDATE, l.TRTIME, l.SEQ_NUMB) AS BIGINT) AS NO
 FROM requests r JOIN {LEDGER_ROWS} l
   ON l.TRACCT = r.ACCTNO
  AND l.TRDATE BETWEEN {ordinal('r.START_DATE')} AND {ordinal('r.END_DATE')})
"""

STATEMENT_SELECT = f"""
TRACCT AS NOMOR_REKENING, {iso('TRDATE')} AS TANGGAL_TRANSAKSI, {hhmmss('TRTIME')} AS JAM_TRANSAKSI,
TRREMK AS DESKRIPSI_TRANSAKSI, {sign('GLSIGN')} AS JENIS_TRANSAKSI, {amount('AMT')} AS NOMINAL
"""

# Lines per request, zero included.
REQUEST_COUNTS = f"""
(SELECT r.JOB_ID, r.NIP,
        CAST(count(l.TRACCT) AS BIGINT) AS LINES
 FROM requests r LEFT JOIN (SELECT DISTINCT TRACCT, TRDATE, TRTIME, SEQ_NUMB FROM ledger) l
   ON l.TRACCT = r.ACCTNO
  AND l.TRDATE BETWEEN {ordinal('r.START_DATE')} AND {ordinal('r.END_DATE')}
 GROUP BY r.JOB_ID, r.NIP)
"""

# Outcome of each request by the fixed precedence.
REQUEST_OUTCOMES = f"""
(SELECT r.*, {fmt('r.TYPE')} AS FORMAT,
        CASE WHEN {ordinal('r.START_DATE')} IS NULL OR {ordinal('r.END_DATE')} IS NULL THEN NULL ELSE c.LINES END AS LINES,
        CASE WHEN {ordinal('r.START_DATE')} IS NULL OR {ordinal('r.END_DATE')} IS NULL THEN 'FAILED'
             WHEN c.LINES = 0 THEN 'NO_DATA'
             WHEN {fmt('r.TYPE')} NOT IN ('PDF', 'CSV') THEN 'FAILED'
             ELSE 'COMPLETED' END AS OUTCOME
 FROM requests r JOIN {REQUEST_COUNTS} c USING (JOB_ID, NIP))
"""


def report_link(root: str = "/reports") -> str:
    return (
        f"'{root}/report_' || CAST(JOB_ID AS VARCHAR) || '_' || CAST(NIP AS VARCHAR) || '_' || CAST(ACCTNO AS VARCHAR)"
        f" || '_' || CAST(START_DATE AS VARCHAR) || '_' || CAST(END_DATE AS VARCHAR) || '.' || lower(FORMAT)"
    )


def int_field(col: str) -> str:
    """A form field as a bigint when, trimmed of spaces, it is ASCII digits that fit."""
    t = f"trim({col}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]+') THEN try_cast({t} AS BIGINT) END)"


def form_reason() -> str:
    s, e = int_field("start_date"), int_field("end_date")
    s_ok = f"({ordinal(f'CAST(CASE WHEN {s} <= 2147483647 THEN {s} END AS INTEGER)')} IS NOT NULL)"
    e_ok = f"({ordinal(f'CAST(CASE WHEN {e} <= 2147483647 THEN {e} END AS INTEGER)')} IS NOT NULL)"
    return (
        f"(CASE WHEN {int_field('nip')} IS NULL THEN 'nip' WHEN {int_field('acctno')} IS NULL THEN 'acctno' "
        f"WHEN {s} IS NULL THEN 'start_date' WHEN {e} IS NULL THEN 'end_date' "
        f"WHEN NOT ({s_ok} AND {e_ok}) THEN 'dates' WHEN length({fmt('type')}) > 3 THEN 'type' END)"
    )


def epoch_ms(col: str) -> str:
    return f"CAST(floor(epoch_us({col}) / 1000) AS BIGINT)"


def utc_yyyymmdd(col: str) -> str:
    d = f"CAST(to_timestamp(floor(epoch_us({col}) / 1000000)) AT TIME ZONE 'UTC' AS DATE)"
    return f"CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"


# The request queue after partial changes: per key and column, the latest change naming it.
REQUEST_STATE = """
(WITH u AS (SELECT DISTINCT * FROM request_updates),
 keys AS (SELECT JOB_ID, NIP FROM requests UNION SELECT JOB_ID, NIP FROM u),
 pick AS (
   SELECT JOB_ID, NIP,
     arg_max_null(ACCTNO, UPDATE_SEQ) FILTER (WHERE list_contains(SET_FIELDS, 'ACCTNO')) AS ACCTNO,
     count(*) FILTER (WHERE list_contains(SET_FIELDS, 'ACCTNO')) AS n_ACCTNO,
     arg_max_null(START_DATE, UPDATE_SEQ) FILTER (WHERE list_contains(SET_FIELDS, 'START_DATE')) AS START_DATE,
     count(*) FILTER (WHERE list_contains(SET_FIELDS, 'START_DATE')) AS n_START_DATE,
     arg_max_null(END_DATE, UPDATE_SEQ) FILTER (WHERE list_contains(SET_FIELDS, 'END_DATE')) AS END_DATE,
     count(*) FILTER (WHERE list_contains(SET_FIELDS, 'END_DATE')) AS n_END_DATE,
     arg_max_null(JOB_STATUS, UPDATE_SEQ) FILTER (WHERE list_contains(SET_FIELDS, 'JOB_STATUS')) AS JOB_STATUS,
     count(*) FILTER (WHERE list_contains(SET_FIELDS, 'JOB_STATUS')) AS n_JOB_STATUS,
     arg_max_null(REQ_DATE, UPDATE_SEQ) FILTER (WHERE list_contains(SET_FIELDS, 'REQ_DATE')) AS REQ_DATE,
     count(*) FILTER (WHERE list_contains(SET_FIELDS, 'REQ_DATE')) AS n_REQ_DATE,
     arg_max_null(LINK_DOWNLOAD, UPDATE_SEQ) FILTER (WHERE list_contains(SET_FIELDS, 'LINK_DOWNLOAD')) AS LINK_DOWNLOAD,
     count(*) FILTER (WHERE list_contains(SET_FIELDS, 'LINK_DOWNLOAD')) AS n_LINK_DOWNLOAD,
     arg_max_null(TYPE, UPDATE_SEQ) FILTER (WHERE list_contains(SET_FIELDS, 'TYPE')) AS TYPE,
     count(*) FILTER (WHERE list_contains(SET_FIELDS, 'TYPE')) AS n_TYPE
   FROM u GROUP BY JOB_ID, NIP)
 SELECT k.JOB_ID, k.NIP,
   CASE WHEN p.n_ACCTNO > 0 THEN p.ACCTNO ELSE r.ACCTNO END AS ACCTNO,
   CASE WHEN p.n_START_DATE > 0 THEN p.START_DATE ELSE r.START_DATE END AS START_DATE,
   CASE WHEN p.n_END_DATE > 0 THEN p.END_DATE ELSE r.END_DATE END AS END_DATE,
   CASE WHEN p.n_JOB_STATUS > 0 THEN p.JOB_STATUS ELSE r.JOB_STATUS END AS JOB_STATUS,
   CASE WHEN p.n_REQ_DATE > 0 THEN p.REQ_DATE ELSE r.REQ_DATE END AS REQ_DATE,
   CASE WHEN p.n_LINK_DOWNLOAD > 0 THEN p.LINK_DOWNLOAD ELSE r.LINK_DOWNLOAD END AS LINK_DOWNLOAD,
   CASE WHEN p.n_TYPE > 0 THEN p.TYPE ELSE r.TYPE END AS TYPE
 FROM keys k LEFT JOIN requests r USING (JOB_ID, NIP) LEFT JOIN pick p USING (JOB_ID, NIP))
"""

# The ledger after corrections: latest UPDATE_SEQ per complete key, else the ledger row.
LEDGER_STATE = """
(WITH u AS (SELECT DISTINCT * FROM ledger_updates
            WHERE TRACCT IS NOT NULL AND TRDATE IS NOT NULL AND TRTIME IS NOT NULL AND SEQ_NUMB IS NOT NULL),
 latest AS (SELECT * EXCLUDE (UPDATE_SEQ, UPDATED_AT, rn) FROM (
   SELECT *, row_number() OVER (PARTITION BY TRACCT, TRDATE, TRTIME, SEQ_NUMB ORDER BY UPDATE_SEQ DESC) AS rn FROM u)
   WHERE rn = 1)
 SELECT * FROM latest
 UNION ALL
 SELECT DISTINCT l.* FROM ledger l
 WHERE NOT EXISTS (SELECT 1 FROM latest x WHERE x.TRACCT = l.TRACCT AND x.TRDATE = l.TRDATE
                   AND x.TRTIME = l.TRTIME AND x.SEQ_NUMB = l.SEQ_NUMB))
"""
