"""Storage I/O for tables, staging, archives, the ledger and databases."""
