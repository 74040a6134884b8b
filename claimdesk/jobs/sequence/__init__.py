"""Payment number sequence checks: every number the ledger issues should be paid, with no gaps."""
