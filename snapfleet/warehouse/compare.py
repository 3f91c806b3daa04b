"""Verify that a restored table contains the same rows as the original."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_rows(
    original_df: DataFrame, restored_df: DataFrame, group_column: str
) -> DataFrame:
    """Count restored rows (`n_rows`) and unmatched rows on either side (`n_differing`) per `group_column` value.

    Entire rows are compared as multisets, with null-safe equality, in a single shuffle.
    Raises `ValueError` if the column names or types differ.
    """
    if original_df.dtypes != restored_df.dtypes:
        raise ValueError(
            f"the columns differ: {original_df.dtypes} and {restored_df.dtypes}"
        )

    def tag_rows(df: DataFrame, is_restored: bool) -> DataFrame:
        return df.select(
            F.struct("*").alias("row"), F.lit(is_restored).alias("is_restored")
        )

    row_counts_df = (
        tag_rows(original_df, False)
        .union(tag_rows(restored_df, True))
        .groupBy("row")
        .agg(
            F.count_if("is_restored").alias("after"),
            F.count_if(~F.col("is_restored")).alias("before"),
        )
    )
    return row_counts_df.groupBy(F.col("row")[group_column].alias(group_column)).agg(
        F.sum("after").alias("n_rows"),
        F.sum(F.abs(F.col("after") - F.col("before"))).alias("n_differing"),
    )
