"""Relational building blocks: projections, filters, lookups, anti joins, grouping and sorting."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from brickyard.functions.cleanse import fold_key

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def project_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Select, order and rename columns: ``{source: target}`` in output order."""
    pairs = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns that are computed once per row, whatever reads them.

    A filter on a plain computed column repeats its whole expression. Where expressions build on each other, the copies
    multiply until the generated code is too large for the JVM to compile. Columns of an exploded array are read as values.
    """
    computed = df.withColumns(dict(columns))
    kept = [c for c in df.columns if c not in columns]
    return computed.select(*kept, F.inline(F.array(F.struct(*columns))))


def drop_null_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Discard rows with a NULL in any business key column."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.filter(cond)


def current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Keep rows whose validity is open-ended (no end date)."""
    return df.filter(F.col(end_col).isNull())


def filter_in(df: DataFrame, col: ColumnOrName, values: Iterable, fold: bool = False) -> DataFrame:
    """Keep rows whose value is in a literal list (optionally ignoring case and trailing spaces)."""
    values = list(values)
    if fold:
        return df.filter(fold_key(col).isin([str(v).rstrip(" ").upper() for v in values]))
    return df.filter(_col(col).isin(values))


def filter_like(df: DataFrame, col: ColumnOrName, pattern: str, ignore_case: bool = True) -> DataFrame:
    """SQL ``LIKE`` search (``%`` any text, ``_`` one character); NULL never matches."""
    c = _col(col)
    return df.filter(c.ilike(pattern) if ignore_case else c.like(pattern))


def escape_like(text: str) -> str:
    """Escape ``LIKE`` wildcards so that ``text`` matches literally."""
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Three-valued filter: rows where the predicate is true (unknown is dropped)."""
    return df.filter(predicate)


def _key_equal(left: Column, right: Column, fold_keys: bool) -> Column:
    return fold_key(left) == fold_key(right) if fold_keys else left == right


def enrich_left(base: DataFrame, lookups: Sequence[tuple[DataFrame, str, str, Mapping[str, str]]],
                fold_keys: bool = False) -> DataFrame:
    """Chain left equi-joins that add attributes to ``base``.

    Each lookup is ``(table, base_key, lookup_key, {lookup_column: output_name})``.
    Unmatched rows get NULLs; repeated lookup keys multiply rows. With ``fold_keys``
    string keys match ignoring case and trailing spaces. The join strategy is left
    to the optimizer: a lookup measured small at run time is broadcast, a large one
    is shuffled with skewed partitions split.
    """
    out = base
    for i, (table, base_key, lookup_key, columns) in enumerate(lookups):
        alias = f"_lk{i}"
        right = table.select(F.col(lookup_key).alias(f"{alias}_key"),
                             *[F.col(src).alias(dst) for src, dst in columns.items()])
        out = out.join(right, _key_equal(out[base_key], right[f"{alias}_key"], fold_keys), "left") \
            .drop(f"{alias}_key")
    return out


def not_in(child: DataFrame, key: ColumnOrName, parent: DataFrame, parent_key: ColumnOrName,
           fold_keys: bool = False) -> DataFrame:
    """Rows of ``child`` whose key is ``NOT IN`` the parent's keys, with SQL semantics.

    One NULL among the parent keys empties the result; a NULL child key is kept
    only when the parent is empty. Implemented as an anti join guarded by two
    scalar subqueries; the distinct parent keys are broadcast only when their
    counted size allows, so a large parent never has to fit in memory.
    """
    pk = fold_key(parent_key) if fold_keys else _col(parent_key)
    ck = fold_key(key) if fold_keys else _col(key)
    keys = parent.select(pk.alias("_pk"))
    is_empty = keys.select(F.count(F.lit(1)) == 0).scalar()
    has_null = keys.select(F.count_if(F.col("_pk").isNull()) > 0).scalar()
    distinct_keys = broadcast_if_small(keys.filter(F.col("_pk").isNotNull()).distinct())
    anti = child.join(distinct_keys, ck == F.col("_pk"), "left_anti")
    return anti.filter(is_empty | (~has_null & ck.isNotNull()))


def unmatched_rows(child: DataFrame, parent: DataFrame, on: Column | str | Sequence[str]) -> DataFrame:
    """Anti join: child rows with no partner in ``parent``; NULL child keys are reported too."""
    return child.join(parent, on, "left_anti")


def group_count(df: DataFrame, keys: Sequence[ColumnOrName], having: Column | str | None = None,
                count_name: str = "count") -> DataFrame:
    """``COUNT(*)`` per key (NULL keys form one group) with an optional ``HAVING`` filter."""
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    return out.filter(having) if having is not None else out


# Rows that a task of `distinct_counts` tells apart, and the most parts that Spark deals rows into without gathering them in memory.
ROWS_PER_PART, MOST_PARTS = 500_000, 200


def distinct_counts(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per ``key``, the exact number of distinct values of ``value`` that aren't NULL; keys without any are left out.

    ``count_distinct`` first gathers the pairs of all rows that a task reads, and so takes more memory the larger the files are. Here pairs
    are dealt into parts of a bounded size before they are compared. ``df`` is counted, so it should be a stored table.
    """
    parts = min(df.count() // ROWS_PER_PART + 1, MOST_PARTS)
    pairs = df.select(key, value).filter(F.col(value).isNotNull()).repartition(parts, key, value).distinct()
    return pairs.groupBy(key).agg(F.count(value).alias(name))


def distinct_rows(df: DataFrame, exprs: Sequence[ColumnOrName]) -> DataFrame:
    """``DISTINCT`` over columns or expressions."""
    return df.select(*exprs).distinct()


def sort_rows(df: DataFrame, cols: Sequence[ColumnOrName | int]) -> DataFrame:
    """Ascending sort on several columns, given by name, Column or 1-based position; NULLs first."""
    order = []
    for c in cols:
        if isinstance(c, int):
            order.append(F.col(df.columns[c - 1]).asc_nulls_first())
        else:
            order.append(_col(c).asc_nulls_first())
    return df.orderBy(*order)


def conform_schema(df: DataFrame, schema, max_text_length: int | None = None) -> DataFrame:
    """Apply a target table's column list: order the columns and cast them to the declared types.

    With ``max_text_length`` a text value longer than the limit fails the job
    (``raise_error``), as a typed insert would; use a quarantine split before this
    to keep such rows out instead.
    """
    cols = []
    for field in schema.fields:
        c = F.col(field.name).cast(field.dataType)
        if max_text_length is not None and field.dataType.simpleString() == "string":
            c = F.when(F.char_length(c) > max_text_length,
                       F.raise_error(F.lit(f"{field.name} longer than {max_text_length} characters"))
                       .cast("string")).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def stamp_load_time(df: DataFrame, at, col: str = "dwh_create_date") -> DataFrame:
    """Add the load timestamp (local time, no zone) to every row; ``at`` is a datetime or its text."""
    text = at.isoformat(sep=" ") if hasattr(at, "isoformat") else str(at)
    return df.withColumn(col, F.lit(text).cast("timestamp_ntz"))


# Largest lookup (in rows and list entries) that is broadcast to every task; beyond it joins shuffle both sides.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it: a lookup of at most ``max_rows`` rows, each entry of a list counted as one.

    Beyond the bound the DataFrame is returned unchanged, and the join is planned
    as a shuffle join (with adaptive skew splitting) instead.
    """
    lists = [F.coalesce(F.size(f.name), F.lit(0)) for f in df.schema.fields if isinstance(f.dataType, ArrayType)]
    count = df.agg(F.sum(sum(lists, F.lit(1)))).first()[0] or 0 if lists else df.count()
    return F.broadcast(df) if count <= max_rows else df
