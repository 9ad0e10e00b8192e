"""Text normalisation used to compare names that differ only in spelling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(c: Column | str) -> Column:
    """Trim outer white space, collapse inner runs to one space, lower-case."""
    c = F.col(c) if isinstance(c, str) else c
    collapsed = F.regexp_replace(c, r"\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.lower(trimmed)
