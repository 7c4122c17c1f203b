"""Quantity expressions: strict decimal casts and the NULL fallbacks the models use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = T.DecimalType(18, 0)
THREE_PLACES = T.DecimalType(18, 3)
WIDE_WHOLE = T.DecimalType(38, 0)
WIDE_THREE = T.DecimalType(38, 3)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_quantity(text: Column | str, scale: int = 3, precision: int = 18) -> Column:
    """Decimal text as ``decimal(precision, scale)``, rounding halves away from zero.

    NULL stays NULL. Text that is not a decimal number fails the job, whatever the
    session's ANSI setting, so a malformed extract never silently loses quantity.
    """
    text = _col(text)
    target = T.DecimalType(precision, scale)
    parsed = text.try_cast(target)
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("malformed quantity text: "), text)).cast(target)
                  ).otherwise(parsed)


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def committed_else_ordered(committed: Column | str, ordered: Column | str) -> Column:
    """The committed quantity unless it is 0 or NULL, then the ordered one."""
    return F.coalesce(F.nullif(_col(committed), F.lit(0)), _col(ordered))


def wide(c: Column | str, scale: int) -> Column:
    """Cast a measure to the wide output type ``decimal(38, scale)``."""
    return _col(c).cast(T.DecimalType(38, scale))
