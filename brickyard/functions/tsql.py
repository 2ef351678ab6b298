"""Scalar helpers with Transact-SQL semantics, which the cleansing rules are specified in.

Spark's built-ins differ from those semantics in a few quiet ways: ``length``
counts trailing spaces, ``/`` returns a double, ``isnull`` is a predicate. These
helpers state the intended meaning explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_len(c: ColumnOrName) -> Column:
    """Length of the value as text, not counting trailing spaces (numbers are measured as text)."""
    return F.length(F.rtrim(_col(c).cast("string")))


def int_divide(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Integer division truncating toward zero (-7 / 2 = -3); division by zero gives NULL."""
    return F.call_function("div", _col(a).cast("bigint"), F.nullif(_col(b), F.lit(0)).cast("bigint"))


def isnull_default(c: ColumnOrName, default) -> Column:
    """The value, or ``default`` when it is NULL."""
    return F.coalesce(_col(c), F.lit(default))


def dateadd_days(c: ColumnOrName, days: int) -> Column:
    """Shift a date by a number of days (negative shifts go back)."""
    return F.date_add(_col(c).cast("date"), days)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds elapsed from ``start`` to ``end``."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def substring1(c: ColumnOrName, pos: int, length: int | None = None) -> Column:
    """One-based substring; past the end gives an empty string."""
    if length is None:
        return F.substr(_col(c), F.lit(pos))
    return F.substring(_col(c), pos, length)
