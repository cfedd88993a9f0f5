"""Tokenization of product text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(*columns: Column | str) -> Column:
    """Split text columns into distinct lowercase tokens, each a maximal run of Unicode letters and numbers."""
    normalized = F.regexp_replace(F.concat_ws(" ", *columns), r"[^\p{L}\p{N}]+", " ")
    return F.array_distinct(F.array_remove(F.split(F.lower(normalized), " "), ""))
