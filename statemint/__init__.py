"""statemint: bank account statements on Spark.

Validates statement requests, selects and formats each account's ledger
rows for the requested period, attaches the account holder's details,
writes one CSV or watermarked PDF per request and records each outcome —
for a whole table or stream of requests in one Spark job.
"""

__version__ = "0.1.0"
