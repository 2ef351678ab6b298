"""Readers for the raw CRM and ERP extracts.

Extracts are read with their declared schema so that nothing is inferred and a
changed source fails loudly instead of silently changing types. Parquet extracts
bind columns by name; delimited files bind by position (their header lines may
differ in case from the declared names).
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brickyard.operators.relational import compute_once
from brickyard.schemas import BRONZE, FEED_LINES
from brickyard.sources.feed import number_ok, strip_carriage_return


def extract_path(source_dir: str, name: str) -> str:
    return os.path.join(source_dir, f"{name}.parquet") if "://" not in source_dir \
        else f"{source_dir.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw extract (``<source_dir>/<name>.parquet``) with its declared schema."""
    schema = BRONZE[name] if name in BRONZE else (FEED_LINES if name == "sales_feed_lines" else None)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(extract_path(source_dir, name))


def read_feed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines of the daily sales delivery files."""
    return read_extract(spark, source_dir, "sales_feed_lines")


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read delimited text files into typed columns bound by position, every line kept.

    Lines end at a line feed and lose one carriage return before it. Quotes are ordinary characters, empty fields
    become NULL, and text keeps its padding. A line that holds the column names, in any case, is a file's header and is
    skipped. ``line`` is the text as delivered; ``reason`` says why it can't be loaded, and is NULL where it can:
    ``field_count``, ``bad_number`` or ``bad_date``.
    """
    header = sep.join(schema.names).lower()
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    lines = lines.withColumn("_text", strip_carriage_return(F.col("line"))).filter(F.lower("_text") != header)
    lines = lines.withColumn("_fields", F.split("_text", re.escape(sep), -1))
    bad = {"bad_number": F.lit(False), "bad_date": F.lit(False)}
    values = {}
    for i, field in enumerate(schema.fields):
        text = F.get("_fields", F.lit(i))
        value = text if isinstance(field.dataType, T.StringType) else F.trim(text).try_cast(field.dataType)
        if isinstance(field.dataType, T.IntegralType):
            bad["bad_number"] |= ~number_ok(text, field.dataType.simpleString())
        elif not isinstance(field.dataType, T.StringType):
            bad["bad_date"] |= (text != "") & value.isNull()
        values[field.name] = F.when(text != "", value)
    reason = F.when(F.size("_fields") != len(schema), "field_count")
    for name, found in bad.items():
        reason = reason.when(found, name)
    return compute_once(lines, {**values, "reason": reason}).select(*values, "line", "reason")


def scan_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    """Read the current version of a stored warehouse table (see :mod:`brickyard.sources.warehouse`)."""
    from brickyard.sources.warehouse import Warehouse

    return Warehouse(spark, root).read(layer, name)
