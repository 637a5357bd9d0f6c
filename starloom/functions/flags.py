"""Boolean flags derived from contact fields and accessibility indicators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def present(c: str | Column) -> Column:
    """False for NULL or exactly '', true otherwise; no trimming, so spaces count as present."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c != F.lit(""), F.lit(False))


def truthy(c: str | Column) -> Column:
    """False for NULL or 0, true for any other number, negatives included."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c != F.lit(0), F.lit(False))


def blank(c: str | Column) -> Column:
    """NULL or exactly ''. Text of spaces only is not blank."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (c == F.lit(""))
