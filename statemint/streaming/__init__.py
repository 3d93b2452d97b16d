"""Structured Streaming jobs that keep the ledger, the queue and the documents current."""
