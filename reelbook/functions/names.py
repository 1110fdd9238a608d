"""Normalisation and tokenisation of title and person names for matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat_ws,
    lower,
    regexp_replace,
    split,
    trim,
    upper,
)


def plain_name(name: Column | str) -> Column:
    """Uppercase and trim the name, and collapse repeated spaces. Accents are preserved."""
    return upper(regexp_replace(trim(name), " {2,}", " "))


def normalize_name(name: Column | str) -> Column:
    """Uppercase the name and strip everything except Unicode letters and digits."""
    return regexp_replace(upper(name), r"[^\p{L}\p{N}]", "")


def distinct_words(*names: Column | str) -> Column:
    """Split the names into distinct lowercase words (Unicode-aware). Never null."""
    words = split(lower(concat_ws(" ", *names)), r"[^\p{L}\p{M}\p{N}]+")
    return array_distinct(array_remove(words, ""))
