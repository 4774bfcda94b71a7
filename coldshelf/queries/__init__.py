"""Queries and jobs that apply the library to a wallet service's data, each a function of ``(spark, data_dir)``.

``data_dir`` contains one Parquet dataset per table and is read-only. Jobs that modify tables work on copies
in the session's scratch space. Each module has a companion ``_sql`` module with equivalent reference SQL, which
the tests run on DuckDB as an independent check.
"""

AREAS = (
    "archiving",
    "staging",
    "exports",
    "selection",
    "payloads",
    "triggers",
    "previews",
    "recovery",
    "archive_store",
    "ledger",
)
