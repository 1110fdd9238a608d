"""Parse the lines of a release file into typed rows, with a rejection reason for malformed lines.

Lines are split on every tab. Quotes are treated literally and nothing is trimmed. Spark's CSV
reader isn't used because it accepts numbers that the format forbids and can't report why it
rejected a line.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    lit,
    size,
    split,
    substring_index,
    when,
)

from reelbook.functions.fields import (
    FIELD_SEPARATOR,
    TEXT,
    null_if_missing,
    parse_field,
)
from reelbook.functions.lists import split_list
from reelbook.sources.layouts import TableLayout


def data_lines(lines: DataFrame, layout: TableLayout) -> DataFrame:
    """Filter out header lines. Concatenated files may repeat the header anywhere."""
    return lines.filter(~col("raw_line").startswith(layout.fields[0].heading))


def extract_line_id() -> Column:
    """Extract the first field of ``raw_line`` (null if missing), even from a malformed line."""
    return null_if_missing(substring_index("raw_line", FIELD_SEPARATOR, 1))


def parse_fields(lines: DataFrame, layout: TableLayout) -> DataFrame:
    """Add the typed columns not already in ``lines``, and a ``reason`` for each malformed line.

    Missing or malformed fields become null instead of raising an error. Lists remain strings.
    """
    # Exploding a one-element array keeps the optimizer from inlining the split into every filter.
    split_once = explode(array(split("raw_line", FIELD_SEPARATOR))).alias("_fields")
    raw_values = [get("_fields", position) for position in range(len(layout.fields))]
    typed_columns = [
        parse_field(raw_value, field.data_type).alias(field.name)
        for raw_value, field in zip(raw_values, layout.fields)
        if field.name not in lines.columns
    ]
    return (
        lines.select("*", split_once)
        .select("*", *typed_columns)
        .withColumn("reason", _rejection_reason(raw_values, layout))
        .drop("_fields")
    )


def parse_lines(lines: DataFrame, layout: TableLayout) -> DataFrame:
    """Parse a file's data lines, adding the typed columns and the rejection ``reason``."""
    return parse_fields(data_lines(lines, layout), layout)


def is_valid_line() -> Column:
    """Return a predicate that is true for well-formed parsed lines."""
    return col("reason").isNull()


def split_list_columns(df: DataFrame, layout: TableLayout) -> DataFrame:
    """Split the comma-separated list columns into arrays."""
    return df.withColumns({name: split_list(name) for name in layout.list_columns})


def _rejection_reason(raw_values: list[Column], layout: TableLayout) -> Column:
    missing_checks, malformed_checks = [], []
    for raw_value, field in zip(raw_values, layout.fields):
        is_present = null_if_missing(raw_value).isNotNull()
        if field.required:
            missing_checks.append(~is_present)
        if field.data_type != TEXT:
            malformed_checks.append(is_present & col(field.name).isNull())
    return (
        when(size("_fields") != len(raw_values), "field_count")
        .when(reduce(or_, missing_checks), "missing_value")
        .when(reduce(or_, malformed_checks, lit(False)), "bad_number")
    )
