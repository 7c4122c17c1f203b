"""Text expressions: blank tests, slices and bulk-load scrubbing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """NULL, empty or only space characters (U+0020). A tab is not blank."""
    return F.coalesce(F.btrim(_col(c), F.lit(" ")), F.lit("")) == F.lit("")


def prefix(c: Column | str, length: int) -> Column:
    """The first ``length`` characters; NULL stays NULL."""
    return F.substring(_col(c), 1, length)


def scrub(c: Column | str) -> Column:
    """NULL becomes ''; each CR and each LF becomes one space."""
    return F.translate(F.coalesce(_col(c).cast("string"), F.lit("")), "\r\n", "  ")
