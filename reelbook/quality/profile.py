"""Column profiling for completeness and cardinality."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField

from reelbook.operators.combine import sum_by, union_all
from reelbook.sources.catalogue import Catalogue
from reelbook.sources.layouts import LAYOUTS


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column with its row, null and exact distinct counts and min/max stats.

    Numeric columns report their min and max value, and text columns their max length. Each table
    is scanned once, and counts are pre-aggregated by value before the shuffle.
    """
    labels, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        unpivoted_dfs.append(_unpivot_table(df, first_column_no=len(labels)))
        labels += [
            struct(lit(table_name).alias("table_name"), lit(name).alias("column_name"))
            for name in df.columns
        ]
    is_null = isnull("text") & isnull("number")
    metrics = {
        "row_count": F.sum("rows"),
        "null_count": F.sum(when(is_null, col("rows"))),
        "distinct_count": count_if(~is_null),
        "min_number": F.min("number"),
        "max_number": F.max("number"),
        "max_length": F.max(length("text")),
    }
    return (
        sum_by(union_all(unpivoted_dfs), ["column_no", "text", "number"])
        .groupBy("column_no")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("label", get(array(*labels), "column_no"))
        .select("label.*", *metrics)
    )


def profile_catalogue(catalogue: Catalogue) -> DataFrame:
    """Run ``profile_tables`` on the four catalogue tables."""
    return profile_tables({layout.table: catalogue.table(layout) for layout in LAYOUTS})


def _unpivot_table(df: DataFrame, first_column_no: int) -> DataFrame:
    """Unpivot to one row per value, plus a zero-weight null per column so empty tables appear."""
    columns = list(enumerate(df.schema, start=first_column_no))
    values = df.select(
        inline(
            array(
                *(_build_value_struct(column_no, field) for column_no, field in columns)
            )
        ),
        lit(1).alias("rows"),
    )
    column_nos = df.sparkSession.range(
        first_column_no, first_column_no + len(columns), 1, 1
    )
    placeholders = column_nos.select(
        col("id").cast("int").alias("column_no"), lit(0).alias("rows")
    )
    return values.unionByName(placeholders, allowMissingColumns=True)


def _build_value_struct(column_no: int, field: StructField) -> Column:
    value, null = col(field.name), lit(None)
    text, number = (
        (null, value) if isinstance(field.dataType, NumericType) else (value, null)
    )
    return struct(
        lit(column_no).alias("column_no"),
        text.cast("string").alias("text"),
        number.cast("double").alias("number"),
    )
