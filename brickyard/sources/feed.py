"""Parser for the raw daily sales delivery files.

Each delivery file arrives as rows of ``(file_name, line_no, arrived_at, line)``.
Line 1 of a file is its header. A data line loses one trailing carriage return and
is split at every comma (quotes are ordinary characters). It is valid when it has
exactly nine fields and every numeric field (3 to 9) is empty or, after removing
surrounding spaces, an optional sign and decimal digits within the column's range.
Everything is a built-in expression, so parsing runs in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.operators.relational import compute_once

# Output columns of a parsed line, in the order of the sales extract, with their types.
FEED_FIELDS = [
    ("sls_ord_num", "string"),
    ("sls_prd_key", "string"),
    ("sls_cust_id", "bigint"),
    ("sls_order_dt", "int"),
    ("sls_ship_dt", "int"),
    ("sls_due_dt", "int"),
    ("sls_sales", "int"),
    ("sls_quantity", "int"),
    ("sls_price", "int"),
]

HEADER_LINE_NO = 1


def strip_carriage_return(line: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def number_ok(field: Column, dtype: str) -> Column:
    """Whether a field is empty or an optional sign and digits within the type's range, apart from spaces around them."""
    t = F.trim(field)
    return (field == F.lit("")) | (t.rlike(r"^[+-]?[0-9]+\z") & t.try_cast(dtype).isNotNull())


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed fields and the line's status to every feed row.

    ``status`` is ``header`` for line 1, ``loaded`` for a valid data line, or the
    reject reason: ``blank``, ``field_count`` or ``bad_number``.
    """
    text = strip_carriage_return(F.col("line"))
    staged = lines.withColumn("_text", text).withColumn("_fields", F.split(F.col("_text"), ",", -1))
    fields = [F.get(F.col("_fields"), i) for i in range(len(FEED_FIELDS))]
    numbers_ok = None
    for i, (_, dtype) in enumerate(FEED_FIELDS):
        if dtype == "string":
            continue
        ok = number_ok(fields[i], dtype)
        numbers_ok = ok if numbers_ok is None else numbers_ok & ok
    status = (
        F.when(F.col("line_no") == HEADER_LINE_NO, F.lit("header"))
        .when(F.col("_text") == F.lit(""), F.lit("blank"))
        .when(F.size("_fields") != len(FEED_FIELDS), F.lit("field_count"))
        .when(~numbers_ok, F.lit("bad_number"))
        .otherwise(F.lit("loaded"))
    )
    # Field values are parsed independently of the status; only loaded lines expose them.
    parsed = {}
    for i, (name, dtype) in enumerate(FEED_FIELDS):
        f = fields[i]
        value = f if dtype == "string" else F.trim(f).try_cast(dtype)
        parsed[name] = F.when(f != F.lit(""), value).cast(dtype)
    return compute_once(staged, {"status": status, **parsed}).drop("_fields", "_text")


def loaded_lines(classified: DataFrame) -> DataFrame:
    """Valid data lines as typed order lines, with their file lineage."""
    return classified.filter(F.col("status") == "loaded").select(
        "file_name", "line_no", *[name for name, _ in FEED_FIELDS])


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Invalid data lines exactly as delivered, with the reason they were refused."""
    return classified.filter(~F.col("status").isin("loaded", "header")).select(
        "file_name", "line_no", "line", F.col("status").alias("reason"))
