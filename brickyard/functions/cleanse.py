"""Cleansing rules as Column expressions.

Every rule is a built-in Spark expression, so it runs inside whole-stage code
generation with no Python in the row path. Trimming removes the space character
U+0020 only; tabs and no-break spaces are data, not padding.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

UNKNOWN = "n/a"

# Closed code lists of the source systems: code (compared trimmed and upper-cased) -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# Open list of country aliases (compared trimmed, ignoring case); other values pass through trimmed.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Strip leading and trailing U+0020 spaces; NULL stays NULL."""
    return F.trim(_col(c))


def trim_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Trim the listed text columns in place."""
    cols = list(cols)
    return df.withColumns({c: trim_spaces(c) for c in cols})


def fold_key(c: ColumnOrName) -> Column:
    """Join key that ignores letter case and trailing spaces (the value itself is left alone)."""
    return F.upper(F.rtrim(_col(c)))


def decode_codes(c: ColumnOrName, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Closed code list: match ``upper(trim(c))`` against ``mapping``; anything else gives ``default``."""
    key = F.upper(trim_spaces(c))
    expr = None
    for label in dict.fromkeys(mapping.values()):
        codes = [code for code, lab in mapping.items() if lab == label]
        cond = key.isin(codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def standardize_values(c: ColumnOrName, aliases: Mapping[str, str], blank: str = UNKNOWN) -> Column:
    """Open code list: map known aliases (ignoring case), blank or NULL to ``blank``, else the trimmed value."""
    t = trim_spaces(c)
    key = F.upper(t)
    expr = F.when(t.isNull() | (t == F.lit("")), F.lit(blank))
    for label in dict.fromkeys(aliases.values()):
        codes = [code.upper() for code, lab in aliases.items() if lab == label]
        expr = expr.when(key.isin(codes), F.lit(label))
    return expr.otherwise(t)


def split_composite_key(df: DataFrame, col: str = "prd_key", category_col: str = "cat_id",
                        prefix_len: int = 5, rest_from: int = 7) -> DataFrame:
    """Cut a composite key by position.

    Characters ``1..prefix_len`` with ``-`` changed to ``_`` become ``category_col``;
    characters from ``rest_from`` on replace ``col`` (empty when the key is shorter).
    """
    key = F.col(col)
    return df.withColumns({
        category_col: F.replace(F.substring(key, 1, prefix_len), F.lit("-"), F.lit("_")),
        col: F.substr(key, F.lit(rest_from)),
    })


def fill_missing(c: ColumnOrName, value) -> Column:
    """Replace NULL by a default value."""
    return F.coalesce(_col(c), F.lit(value))


def truncate_to_date(c: ColumnOrName) -> Column:
    """Drop the time of day."""
    return _col(c).cast("date")


def parse_int_date(c: ColumnOrName, strict: bool = False) -> Column:
    """Convert a ``yyyymmdd`` integer to a date.

    NULL, 0, or a value whose decimal text is not eight characters long gives NULL.
    An eight-character value that is not a calendar date (``20230230``, ``-1234567``)
    gives NULL, or raises when ``strict``. The date is assembled from its digits,
    which avoids formatting and parsing text for every row. The expression is kept short:
    the JVM doesn't compile generated code of over 8000 bytes, and a line has several dates.
    """
    v = _col(c)
    if strict:
        text = v.cast("string")
        return F.when(v.isNull() | (v == 0) | (F.length(text) != 8), F.lit(None).cast("date")) \
            .otherwise(F.to_date(text, "yyyyMMdd"))
    year = F.call_function("div", v, F.lit(10000)).cast("int")
    month = (F.call_function("div", v, F.lit(100)) % 100).cast("int")
    midnight = [F.lit(0)] * 3
    date = F.try_make_timestamp_ntz(year, month, (v % 100).cast("int"), *midnight).cast("date")
    return F.when((v >= 10_000_000) & (v <= 99_999_999), date)


def _expected_amount(qty: Column, price: Column) -> Column:
    # Computed in bigint, so int inputs cannot overflow; a result outside int range becomes NULL.
    return (qty.cast("bigint") * F.abs(price.cast("bigint"))).try_cast("int")


def repair_amount(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Sales amount: ``qty * |price|`` when the amount is NULL, not positive or inconsistent.

    The consistency test is unknown (so the amount stays) when quantity or price is NULL.
    """
    a, q, p = _col(amount), _col(qty), _col(price)
    expected = _expected_amount(q, p)
    return F.when(a.isNull() | (a <= 0) | (a != expected), expected).otherwise(a)


def repair_unit_price(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Unit price: ``amount / qty`` truncated toward zero when the price is NULL or not positive.

    A zero or NULL quantity gives NULL. Reads the original amount, not the repaired one.
    """
    a, q, p = _col(amount), _col(qty), _col(price)
    quotient = F.call_function("div", a.cast("bigint"), F.nullif(q, F.lit(0)).cast("bigint")).try_cast("int")
    return F.when(p.isNull() | (p <= 0), quotient).otherwise(p)


def strip_prefix(c: ColumnOrName, prefix: str = "NAS") -> Column:
    """Remove one leading ``prefix`` (matched in any letter case); NULL stays NULL."""
    v = _col(c)
    n = len(prefix)
    return F.when(F.upper(F.substring(v, 1, n)) == F.lit(prefix.upper()),
                  F.substr(v, F.lit(n + 1))).otherwise(v)


def remove_separators(c: ColumnOrName, chars: str = "-") -> Column:
    """Delete every occurrence of the given characters."""
    return F.translate(_col(c), chars, "")


def _as_date(as_of) -> dt.date:
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.datetime.fromisoformat(str(as_of)).date()


def null_future_dates(c: ColumnOrName, as_of) -> Column:
    """Dates later than the date of ``as_of`` become NULL; old dates are kept."""
    v = _col(c)
    return F.when(v <= F.lit(_as_date(as_of)), v)


def prefer_source(primary: ColumnOrName, *fallbacks: ColumnOrName, unknown: str = UNKNOWN) -> Column:
    """Take ``primary`` unless it is unknown or NULL, then the first non-NULL fallback, then ``unknown``."""
    return F.coalesce(F.nullif(_col(primary), F.lit(unknown)), *[_col(f) for f in fallbacks], F.lit(unknown))
