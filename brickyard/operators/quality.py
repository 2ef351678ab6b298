"""Data-quality operators.

Checks return the offending rows (an empty result means the check passes);
profiles and previews return values for a person to review. Every operator takes
DataFrames and column names, so the same check runs on any layer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brickyard.functions.cleanse import fold_key, repair_amount, repair_unit_price
from brickyard.operators.relational import broadcast_if_small, enrich_left, not_in
from brickyard.session import checkpointed

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_primary_key(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """Key values that are repeated or NULL, with their row counts (partially aggregated before the shuffle)."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    null_key = None
    for k in keys:
        c = F.col(k).isNull()
        null_key = c if null_key is None else null_key | c
    return counted.filter((F.col(count_name) > 1) | null_key)


def check_padding(df: DataFrame, cols: Sequence[str], side: str = "both") -> DataFrame:
    """Rows where any listed text column has leading (or, with ``side="both"``, trailing) spaces."""
    cond = None
    for c in cols:
        stripped = F.ltrim(F.col(c)) if side == "leading" else F.trim(F.col(c))
        test = F.col(c) != stripped
        cond = test if cond is None else cond | test
    return df.filter(cond)


def padded_values(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Distinct padded values per column with their row counts, in one scan of ``df``."""
    long = df.unpivot([], list(cols), "column_name", "value")
    return (
        long.filter(F.col("value") != F.trim(F.col("value")))
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "value", "row_count")
    )


def profile_domain(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Distinct values of several columns (NULL included) with row counts, in one scan."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], list(cols), "column_name", "value")
    return (
        long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(table_name).alias("table_name"), "column_name", "value", "row_count")
    )


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows whose value is negative or NULL; zero passes."""
    return df.filter(F.col(col).isNull() | (F.col(col) < 0))


def check_date_order(df: DataFrame, ordered_cols: Sequence[str]) -> DataFrame:
    """Rows with dates for which :func:`out_of_order` holds."""
    return df.filter(out_of_order([F.col(c) for c in ordered_cols]))


def out_of_order(dates: Sequence[Column]) -> Column:
    """True if any date is later than one listed after it, next to it or not; equal and missing dates pass."""
    return reduce(Column.__or__, [F.coalesce(a > b, F.lit(False)) for a, b in combinations(dates, 2)])


def invalid_int_date(c: ColumnOrName, lo: int = 19000101, hi: int = 20500101) -> Column:
    """True for integer dates that are not positive, not eight digits long, or outside ``[lo, hi]``."""
    v = _col(c)
    return (v <= 0) | (F.length(v.cast("string")) != 8) | (v > hi) | (v < lo)


def check_int_date(df: DataFrame, cols: Sequence[str], lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """Per row and column, integer dates failing :func:`invalid_int_date`; 0 is shown as NULL."""
    long = df.select(*cols).unpivot([], list(cols), "column_name", "value")
    return long.filter(invalid_int_date("value", lo, hi)).select(
        "column_name", F.nullif(F.col("value"), F.lit(0)).alias("value"))


def check_date_range(df: DataFrame, col: str, lo, hi) -> DataFrame:
    """Distinct dates earlier than ``lo`` or later than ``hi``."""
    return df.select(col).filter((F.col(col) < F.lit(lo)) | (F.col(col) > F.lit(hi))).distinct()


def measure_inconsistent(amount: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """True when amount differs from quantity x price, or any of the three is NULL, zero or negative."""
    a, q, p = _col(amount), _col(qty), _col(price)
    product = q.cast("bigint") * p.cast("bigint")
    return (a.isNull() | q.isNull() | p.isNull() | (a <= 0) | (q <= 0) | (p <= 0)
            | (a.cast("bigint") != product))


def check_measure_consistency(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct (amount, quantity, price) triples failing :func:`measure_inconsistent`."""
    return df.select(amount, qty, price).filter(measure_inconsistent(amount, qty, price)).distinct()


def check_references(child: DataFrame, references: Mapping[str, tuple[str, DataFrame, str, bool]]) -> DataFrame:
    """Child rows with keys that match no non-NULL parent key, in one pass over the child: ``check_name`` and the child's columns.

    ``references`` are ``{check_name: (key, parent, parent_key, fold_keys)}``; a row appears once per check that it fails. NULL keys fail
    only when the parent has no keys at all.
    """
    rows, failed = child, []
    for i, (name, (key, parent, parent_key, fold_keys)) in enumerate(references.items()):
        own, other = (fold_key(key), fold_key(parent_key)) if fold_keys else (F.col(key), F.col(parent_key))
        keys = checkpointed(parent.select(other.alias(f"_parent{i}")).filter(F.col(f"_parent{i}").isNotNull()).distinct())
        rows = rows.join(broadcast_if_small(keys), own == F.col(f"_parent{i}"), "left")
        failed.append(F.when(F.col(f"_parent{i}").isNull() & (own.isNotNull() | F.lit(keys.isEmpty())), F.lit(name)))
    return rows.select(F.explode(F.array_compact(F.array(*failed))).alias("check_name"), *child.columns)


def check_conformed_keys(child: DataFrame, key_expr: ColumnOrName, parent: DataFrame, parent_key: str,
                         fold_keys: bool = True) -> DataFrame:
    """Non-NULL normalised child ids that still match no parent key."""
    expr = _col(key_expr)
    staged = child.withColumn("_conformed", expr).filter(F.col("_conformed").isNotNull())
    known = parent.filter(F.col(parent_key).isNotNull())
    return not_in(staged, "_conformed", known, parent_key, fold_keys).drop("_conformed")


def check_join_fanout(base: DataFrame, key: ColumnOrName, count_name: str = "row_count") -> DataFrame:
    """Business keys occurring more than once after a dimension's joins."""
    return base.groupBy(_col(key).alias("business_key")).agg(F.count(F.lit(1)).alias(count_name)) \
        .filter(F.col(count_name) > 1)


def join_fanout(base: DataFrame, lookups, key: str, fold_keys: bool = True) -> DataFrame:
    """Apply a dimension's lookups, then report keys that occur more than once."""
    return check_join_fanout(enrich_left(base, lookups, fold_keys), key)


def check_fact_orphans(fact: DataFrame, key: str) -> DataFrame:
    """Fact rows whose surrogate key found no dimension row (including facts with a NULL natural key)."""
    return fact.filter(F.col(key).isNull())


def profile_source_conflicts(df: DataFrame, sources: Mapping[str, ColumnOrName], resolved: ColumnOrName,
                             resolved_name: str = "resolved") -> DataFrame:
    """Distinct combinations of source values and the resolved value."""
    return df.select(*[_col(c).alias(n) for n, c in sources.items()], _col(resolved).alias(resolved_name)).distinct()


def preview_mapping(df: DataFrame, col: str, rule: Column, before: str = "before", after: str = "after") -> DataFrame:
    """Distinct before-and-after pairs of a standardisation rule."""
    return df.select(F.col(col).alias(before), rule.alias(after)).distinct()


def preview_measure_repair(df: DataFrame, amount: str, qty: str, price: str) -> DataFrame:
    """Distinct failing triples beside the amount and price the repair rules give them."""
    failing = df.filter(measure_inconsistent(amount, qty, price))
    return failing.select(
        F.col(amount).alias("old_sales"), F.col(qty).alias("old_quantity"), F.col(price).alias("old_price"),
        repair_amount(amount, qty, price).alias("new_sales"),
        repair_unit_price(amount, qty, price).alias("new_price"),
    ).distinct()


def preview_validity(df: DataFrame, keys, start: str, end: str, only=None, tie_break=(),
                     derived_name: str = "derived_end_date") -> DataFrame:
    """Source end dates beside the ones rebuilt from each next version's start, optionally for chosen keys.

    ``keys`` are the version-grouping key expressions; ``only`` restricts the
    output to rows whose first key is in the given list (compared folded).
    """
    from brickyard.operators.dimensional import derive_validity

    derived = derive_validity(df, keys, start, derived_name, tie_break=list(tie_break))
    if only is not None:
        first = keys[0]
        derived = derived.filter(fold_key(first).isin([str(v).rstrip(" ").upper() for v in only]))
    return derived.withColumns({start: F.col(start).cast("date"), end: F.col(end).cast("date")})


def long_text(df: DataFrame, table_name: str, max_length: int) -> DataFrame:
    """One row per row and text column whose value is longer than ``max_length`` characters."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not text_cols:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, value string, length int")
    long = df.select(*text_cols).unpivot([], text_cols, "column_name", "value")
    return long.filter(F.char_length("value") > max_length).select(
        F.lit(table_name).alias("table_name"), "column_name", "value",
        F.char_length("value").cast("int").alias("length"))


def completeness_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, NULLs, blank texts and distinct non-NULL values, from one scan.

    Values are unpivoted to text (exact for every column type used here) and
    counted per (column, value) with a partial aggregation, so a value held by a
    third of all rows is reduced before the shuffle.
    """
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    cols = df.columns
    staged = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = staged.unpivot([], cols, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    is_text = F.col("column_name").isin(sorted(text_cols)) if text_cols else F.lit(False)
    blank = is_text & F.col("value").isNotNull() & (F.trim(F.col("value")) == F.lit(""))
    stats = per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.sum(F.when(blank, F.col("n"))).alias("blank_count"),
        F.count("value").alias("distinct_count"),
    )
    # Every column gets a row, even when the table is empty.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(stats, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("row_count", "null_count", "blank_count", "distinct_count")])


def count_violations(df: DataFrame, checks: Mapping[str, Sequence[Column]]) -> DataFrame:
    """Violations of all checks that look at single rows of ``df``, counted in one aggregate: ``check_name``, ``violations``.

    ``checks`` are the conditions of each check; a row counts once per condition that is true for it.
    """
    totals = df.agg(*[reduce(Column.__add__, map(F.count_if, conditions)).alias(name) for name, conditions in checks.items()])
    return totals.unpivot([], list(checks), "check_name", "violations")


def violation_counts(names: Sequence[str], counts: Sequence[DataFrame]) -> DataFrame:
    """One row per check with its violations, added up over all of ``counts``, and pass flag."""
    checks = counts[0].sparkSession.createDataFrame([(n,) for n in names], "check_name string")
    total = reduce(DataFrame.unionByName, counts).groupBy("check_name").agg(F.sum("violations").alias("violations"))
    violations = F.coalesce("violations", F.lit(0)).cast("bigint")
    return checks.join(F.broadcast(total), "check_name", "left").select("check_name", violations.alias("violations"), (violations == 0).alias("passed"))


def fold(c: ColumnOrName) -> Column:
    return fold_key(c)
