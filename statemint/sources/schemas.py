"""Declared schemas of the statement service's tables.

Every reader in this package applies one of these schemas instead of
inferring types, so a file that drifts from the declared layout fails fast
or yields typed NULLs rather than silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Key of the ledger: one time series per account, ordered by date, time and
# journal sequence number.
LEDGER_KEY = ["TRACCT", "TRDATE", "TRTIME", "SEQ_NUMB"]

# Key of the request queue. JOB_ID alone repeats when two requesters submit in
# the same millisecond, so every "per request" step uses both columns.
REQUEST_KEY = ["JOB_ID", "NIP"]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("TRACCT", T.LongType()),
        T.StructField("TRDATE", T.IntegerType()),
        T.StructField("TRTIME", T.IntegerType()),
        T.StructField("SEQ_NUMB", T.LongType()),
        T.StructField("TRBR", T.IntegerType()),
        T.StructField("TRDAT6", T.StringType()),
        T.StructField("TRDORC", T.StringType()),
        T.StructField("TRANCD", T.IntegerType()),
        T.StructField("AMT", T.DecimalType(32, 2)),
        T.StructField("AUXTRC", T.StringType()),
        T.StructField("TRREMK", T.StringType()),
        T.StructField("EFTACC", T.StringType()),
        T.StructField("TREFFD", T.IntegerType()),
        T.StructField("TREFF6", T.StringType()),
        T.StructField("TRUSER", T.StringType()),
        T.StructField("TRATYP", T.StringType()),
        T.StructField("TRCTYP", T.StringType()),
        T.StructField("SEQ", T.DecimalType(9, 0)),
        T.StructField("SERIAL", T.DecimalType(8, 0)),
        T.StructField("TLBDS1", T.StringType()),
        T.StructField("TLBDS2", T.StringType()),
        T.StructField("DEBIT", T.DecimalType(32, 2)),
        T.StructField("KREDIT", T.DecimalType(32, 2)),
        T.StructField("GLSIGN", T.StringType()),
    ]
)

LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

# A correction row: a delivery sequence, a delivery time and a full
# replacement ledger row.
LEDGER_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("UPDATE_SEQ", T.LongType()),
        T.StructField("UPDATED_AT", T.TimestampType()),
        *LEDGER_SCHEMA.fields,
    ]
)

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("JOB_ID", T.LongType()),
        T.StructField("NIP", T.LongType()),
        T.StructField("ACCTNO", T.LongType()),
        T.StructField("START_DATE", T.IntegerType()),
        T.StructField("END_DATE", T.IntegerType()),
        T.StructField("JOB_STATUS", T.StringType()),
        T.StructField("REQ_DATE", T.IntegerType()),
        T.StructField("LINK_DOWNLOAD", T.StringType()),
        T.StructField("TYPE", T.StringType()),
    ]
)

REQUEST_COLUMNS = [f.name for f in REQUEST_SCHEMA.fields]
REQUEST_VALUE_COLUMNS = [c for c in REQUEST_COLUMNS if c not in REQUEST_KEY]

# A change to the queue: SET_FIELDS names the columns it sets; a column it
# does not name is NULL and means "unchanged".
REQUEST_UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("UPDATE_SEQ", T.LongType()),
        T.StructField("UPDATED_AT", T.TimestampType()),
        T.StructField("JOB_ID", T.LongType()),
        T.StructField("NIP", T.LongType()),
        T.StructField("SET_FIELDS", T.ArrayType(T.StringType())),
        *[f for f in REQUEST_SCHEMA.fields if f.name not in REQUEST_KEY],
    ]
)

# Request forms exactly as typed; every field is text.
RAW_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("nip", T.StringType()),
        T.StructField("acctno", T.StringType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("end_date", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

ACCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("ACCTNO", T.LongType()),
        T.StructField("CIFNO", T.StringType()),
    ]
)

# The seven customer columns a statement uses. The customer table has 150
# more; they pass through a scan but no statement reads them.
CUSTOMER_STATEMENT_SCHEMA = T.StructType(
    [
        T.StructField("CIFNO", T.StringType()),
        T.StructField("NAMA_LENGKAP", T.StringType()),
        T.StructField("TANGGAL_LAHIR", T.DateType()),
        T.StructField("ALAMAT_ID1", T.StringType()),
        T.StructField("ALAMAT_ID2", T.StringType()),
        T.StructField("ALAMAT_ID3", T.StringType()),
        T.StructField("JENIS_PEKERJAAN", T.StringType()),
    ]
)

CUSTOMER_STATEMENT_COLUMNS = [f.name for f in CUSTOMER_STATEMENT_SCHEMA.fields]

# Statement line labels as printed; DataFrame columns use underscores.
STATEMENT_LABELS = [
    "NO",
    "NOMOR REKENING",
    "TANGGAL TRANSAKSI",
    "JAM TRANSAKSI",
    "DESKRIPSI TRANSAKSI",
    "JENIS TRANSAKSI",
    "NOMINAL",
]
STATEMENT_COLUMNS = [label.replace(" ", "_") for label in STATEMENT_LABELS]

# Declared precision limits of the store's numeric columns.
DECIMAL_LIMITS = {"AMT": 30, "DEBIT": 30, "KREDIT": 30, "SEQ": 9, "SERIAL": 8}
