"""Conversions between TSV fields and typed values."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_replace, when
from pyspark.sql.types import DataType, DecimalType, IntegerType, StringType

FIELD_SEPARATOR = "\t"
NULL_TOKEN = "\\N"

TEXT = StringType()
INT = IntegerType()
RATING = DecimalType(3, 1)

# Spark's casts accept padding, exponents and extra decimal places; the file format doesn't.
_NUMBER_PATTERNS = {
    INT: r"\A[+-]?[0-9]+\z",
    RATING: r"\A[0-9]{1,2}(\.[0-9])?\z",
}


def null_if_missing(field: Column) -> Column:
    """Return null for an empty field or the null token, otherwise the field unchanged."""
    return when(~field.isin("", NULL_TOKEN), field)


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if missing, malformed or out of range."""
    if data_type == TEXT:
        return null_if_missing(field)
    return when(field.rlike(_NUMBER_PATTERNS[data_type]), field.try_cast(data_type))


def format_field(value: Column, data_type: DataType) -> Column:
    """Format a value as a TSV field, replacing unsupported tabs and line breaks with spaces."""
    text = (
        regexp_replace(value, "[\t\r\n]", " ")
        if data_type == TEXT
        else value.cast(TEXT)
    )
    return coalesce(text, lit(NULL_TOKEN))
