"""Data retention and archival on Spark: stage expired rows, export them, verify, then delete."""
