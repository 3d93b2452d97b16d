"""DataFrame-to-DataFrame operators over the ledger, customers and requests."""
