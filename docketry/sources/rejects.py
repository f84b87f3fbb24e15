"""Track rejected input alongside valid rows so that a single parse produces both."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when


def reject(*origin_columns: str) -> Column:
    """Build the `reject` struct from `origin_columns` and `reason`; null for valid rows.

    Selecting it instead of the origin columns drops the raw text from all valid rows.
    """
    return when(col("reason").isNotNull(), struct(*origin_columns, "reason")).alias(
        "reject"
    )


def split_rejects(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid rows and flattened rejects. `df` should be cheap to read twice."""
    valid_df = df.where(isnull("reject")).drop("reject")
    return valid_df, df.where(isnotnull("reject")).select("reject.*")
