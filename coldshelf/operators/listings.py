"""Sorted listings for manual inspection. Exports do not use pagination."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldshelf.operators.expiry import validate_batch_size, union_with_label
from coldshelf.operators.windows import Ranking

PAGE_SIZE = 10_000


def get_page(
    df: DataFrame, key: str, page_no: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of rows, paginated by a unique key. ``page_no`` and ``row_no`` are zero-based.

    Only the key column is ranked, so full rows are fetched just for the requested page.
    """
    validate_batch_size(page_size)
    offset = page_no * page_size
    ranked_keys_df = Ranking(df.select(key), F.col(key)).numbered(
        "row_no", offset + page_size
    )
    keys_df = ranked_keys_df.withColumn("row_no", F.col("row_no") - 1)
    return df.join(keys_df.filter(F.col("row_no") >= offset), key).select(
        F.lit(page_size).alias("page_size"),
        F.lit(page_no).alias("page_no"),
        "row_no",
        *df.columns,
    )


def concat_tables(
    tables: Mapping[str, DataFrame], label_col: str, key: str
) -> DataFrame:
    """Union the tables and add a global one-based ``row_no``, ordered by table and then by key."""
    numbered_dfs, offset = {}, 0
    for name, df in tables.items():
        ranking = Ranking(df, F.col(key))
        numbered_dfs[name] = ranking.numbered("row_no").withColumn(
            "row_no", F.col("row_no") + offset
        )
        offset += ranking.size
    listing_df = union_with_label(numbered_dfs, label_col)
    return listing_df.select(
        "row_no", *(name for name in listing_df.columns if name != "row_no")
    )
