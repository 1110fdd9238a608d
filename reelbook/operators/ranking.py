"""Top-k operators. Tie-breaking is nondeterministic unless given a total order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows in order, with their rank in a leading ``place`` column.

    Each task keeps only its local top ``k``, which avoids a full sort.
    """
    rank = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("place"), "*").orderBy("place")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    With ``keep_ties``, tied rows share a rank and are all kept. Spark applies the limit both
    before and after the shuffle, so no task receives the whole of a large group.
    """
    rank_function = F.rank() if keep_ties else row_number()
    rank = rank_function.over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= k)
