"""Helpers for comma-separated lists. Item comparison is case- and whitespace-sensitive."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    lit,
    split,
)

SEPARATOR = ","


def split_list(text: Column | str) -> Column:
    """Split a list into its non-empty items, preserving order and duplicates. Null stays null."""
    return array_remove(split(text, SEPARATOR), "")


def join_list(items: Column | str) -> Column:
    """Join an array into a comma-separated string. Null stays null."""
    return array_join(items, SEPARATOR)


def distinct_items(*texts: Column | str) -> Column:
    """Return the distinct items of one or more lists, in order of first occurrence. Never null.

    Deduplicating within the row avoids a shuffle to remove duplicates after exploding.
    """
    return array_distinct(split_list(concat_ws(SEPARATOR, *texts)))


def has_items(text: Column | str) -> Column:
    """Return whether the list has a non-empty item. Never null."""
    return coalesce(btrim(text, lit(SEPARATOR)) != "", lit(False))
