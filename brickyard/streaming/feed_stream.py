"""Continuous loading of the daily sales delivery files with Structured Streaming.

Delivery files land as Parquet files of ``(file_name, line_no, arrived_at, line)``
rows in a landing folder, in arrival order. Every job reads that folder as a
file stream and keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off:

- :func:`start_feed_to_silver` parses and cleanses arriving lines into two
  Parquet file sinks, loaded lines and quarantined lines. The file sink records
  every committed batch in its own log, so a batch replayed after a restart is
  not written twice and readers never see uncommitted files.
- :func:`start_daily_totals` keeps running daily totals in the streaming state
  store (complete output, one published snapshot per batch) and sends too-late
  lines to a side table through a second append-only query.
- :func:`start_feed_dedup` drops re-delivered lines. What was seen is kept in the
  state store across restarts, so repeats stay dropped.
- :func:`start_upsert` merges arriving lines into a stored table keyed by order and
  product. The table is cut into parts by a hash of the key, and a batch rewrites
  only the parts it has rows of.

No job deletes or overwrites output: sinks append, and what a batch writes is
published through the warehouse's commit log, so readers never see half of it and
a replayed batch replaces itself. As with Spark's own file sink, an output folder
belongs to one checkpoint.

``read_*`` functions return the current result of each job's output folders.
"""

from __future__ import annotations

import os
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from brickyard.plans.common import DEFAULT_AS_OF
from brickyard.plans.silver import sales_rules
from brickyard.schemas import FEED_LINES, schema_of
from brickyard.sources.feed import classify_lines, rejected_lines, strip_carriage_return
from brickyard.sources.warehouse import Warehouse, full_refresh

DEFAULT_LATE_DAYS = 7
STREAM_ORDER = ["arrived_at", "file_name", "line_no"]


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts]) if "://" in root else os.path.join(root, *parts)


def read_landing(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of feed rows, oldest files first."""
    reader = spark.readStream.schema(FEED_LINES).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def cleansed_feed_lines(lines: DataFrame, as_of=DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """(cleansed loaded lines with lineage and arrival time, rejected lines with reason)."""
    classified = classify_lines(lines)
    loaded = classified.filter(F.col("status") == "loaded").select(
        "file_name", "line_no", "arrived_at", *sales_rules())
    return loaded, rejected_lines(classified)


def _start(writer, trigger: dict | None):
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger).start()


@contextmanager
def _partitions(spark: SparkSession, number: int):
    """Queries started within shuffle into ``number`` partitions: a query copies the session's settings when it starts."""
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, number)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


# -- load into silver ----------------------------------------------------------------------------
def start_feed_to_silver(spark: SparkSession, landing: str, output: str, checkpoint: str,
                         as_of=DEFAULT_AS_OF, files_per_batch: int | None = None,
                         trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Parse, validate and cleanse arriving lines into a lines sink and a quarantine sink, exactly once."""
    loaded, rejected = cleansed_feed_lines(read_landing(spark, landing, files_per_batch), as_of)
    lines = _start(loaded.drop("arrived_at").writeStream.format("parquet")
                   .option("path", _join(output, "lines")).option("checkpointLocation", _join(checkpoint, "lines")),
                   trigger)
    quarantine = _start(rejected.writeStream.format("parquet").option("path", _join(output, "quarantine"))
                        .option("checkpointLocation", _join(checkpoint, "quarantine")), trigger)
    return lines, quarantine


def read_feed_silver(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(_join(output, "lines"))


def read_feed_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(_join(output, "quarantine"))


# -- daily totals --------------------------------------------------------------------------------
#: Partitions of the running totals, which have one row per order date. Each writes a file per batch, however little it holds.
TOTALS_PARTS = 8


def _dated_lines(stream: DataFrame, as_of, late_days: int) -> DataFrame:
    loaded, _ = cleansed_feed_lines(stream, as_of)
    dated = loaded.filter(F.col("sls_order_dt").isNotNull())
    return dated.withColumn("_too_late",
                            F.date_diff(F.col("arrived_at").cast("date"), F.col("sls_order_dt")) > late_days)


def start_daily_totals(spark: SparkSession, landing: str, output: str, checkpoint: str,
                       late_days: int = DEFAULT_LATE_DAYS, as_of=DEFAULT_AS_OF,
                       files_per_batch: int | None = None,
                       trigger: dict | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Running revenue per order date in the state store; lines arriving too late go to a side table."""
    lines = _dated_lines(read_landing(spark, landing, files_per_batch), as_of, late_days)
    totals = lines.filter(~F.col("_too_late")).groupBy(F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("sls_quantity").cast("bigint")).alias("units"),
        F.sum(F.col("sls_sales").cast("bigint")).alias("revenue"),
    )

    warehouse = Warehouse(spark, output)

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        full_refresh(batch, warehouse, "feed", "daily_totals", f"batch-{batch_id}")

    with _partitions(spark, TOTALS_PARTS):
        totals_query = _start(
            totals.writeStream.outputMode("complete").foreachBatch(write_snapshot)
            .option("checkpointLocation", _join(checkpoint, "totals")), trigger)
    late = lines.filter(F.col("_too_late")).select(
        "file_name", "line_no", F.col("sls_order_dt").alias("order_date"),
        F.col("arrived_at").cast("date").alias("arrival_date"))
    late_query = _start(
        late.writeStream.format("parquet").option("path", _join(output, "too_late"))
        .option("checkpointLocation", _join(checkpoint, "too_late")), trigger)
    return totals_query, late_query


def read_daily_totals(spark: SparkSession, output: str) -> DataFrame:
    """The latest complete totals snapshot."""
    return Warehouse(spark, output).read("feed", "daily_totals").select(
        "order_date", "line_count", F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast("bigint").alias("revenue"))


# -- de-duplication ------------------------------------------------------------------------------
DISTINCT_LINES = schema_of("file_name string, line_no bigint, line string")

#: Partitions of the lines seen so far. Each writes a file per batch and holds its share of all lines in memory, and their
#: number is fixed for the life of a checkpoint.
SEEN_PARTS = 24


def start_feed_dedup(spark: SparkSession, landing: str, output: str, checkpoint: str,
                     files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Keep the first arrival of every distinct data line; state survives restarts.

    The state of a line holds its first arrival and the times of the first and the last batch that had it. All rows of a
    batch share one time, which a replay repeats, so a line is new exactly if both are equal.
    """
    stream = read_landing(spark, landing, files_per_batch)
    data = stream.filter(F.col("line_no") != 1).withColumn("line", strip_carriage_return(F.col("line"))) \
        .filter(F.col("line") != "").withColumn("batch_time", F.current_timestamp())
    lines = data.groupBy("line").agg(F.min(F.struct(*STREAM_ORDER)).alias("first"), F.min("batch_time").alias("since"),
                                     F.max("batch_time").alias("until"))
    new = lines.filter("since = until").select("first.file_name", "first.line_no", "line")
    warehouse = Warehouse(spark, output)

    def write_new_lines(batch: DataFrame, batch_id: int) -> None:
        full_refresh(batch, warehouse, "distinct_lines", f"batch-{batch_id}", f"batch-{batch_id}")

    with _partitions(spark, SEEN_PARTS):
        return _start(new.writeStream.outputMode("update").foreachBatch(write_new_lines).option("checkpointLocation", checkpoint), trigger)


def read_feed_dedup(spark: SparkSession, output: str) -> DataFrame:
    return Warehouse(spark, output).read_layer("distinct_lines", DISTINCT_LINES)


# -- upsert --------------------------------------------------------------------------------------
def merge_key(c: str):
    """Merge key part: surrounding spaces and double quotes removed, upper-cased."""
    return F.upper(F.btrim(F.col(c), F.lit(' "')))


MERGED_LINES = schema_of(
    "order_key string, product_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, sls_due_dt date, "
    "sls_sales int, sls_quantity int, sls_price int, file_name string, line_no bigint, arrived_at timestamp_ntz"
)
MERGE_KEY = ["order_key", "product_key"]

#: Parts of the merged table. One task merges one part, so choose it such that a part holds some hundred megabytes. A batch
#: usually has rows of every part and writes a file for each, which takes longer than merging small parts.
MERGE_PARTS = 24


def _last_per_key(rows: DataFrame, *within: str) -> DataFrame:
    values = [c for c in MERGED_LINES.names if c not in MERGE_KEY]
    last = rows.groupBy(*within, *MERGE_KEY).agg(F.max_by(F.struct(*values), F.struct(*STREAM_ORDER)).alias("last"))
    return last.select(*within, *MERGE_KEY, "last.*")


def start_upsert(spark: SparkSession, landing: str, output: str, checkpoint: str, as_of=DEFAULT_AS_OF,
                 files_per_batch: int | None = None, trigger: dict | None = None, parts: int = MERGE_PARTS) -> StreamingQuery:
    """Merge arriving lines into the stored table keyed by (order, product); later rows win.

    The table keeps each row's place in the stream, so merging a batch again changes nothing. ``parts`` must stay the same
    for the life of a table.
    """
    loaded, _ = cleansed_feed_lines(read_landing(spark, landing, files_per_batch), as_of)
    keyed = loaded.withColumns({"order_key": merge_key("sls_ord_num"), "product_key": merge_key("sls_prd_key")})
    keyed = keyed.filter((F.col("order_key") != "") & (F.col("product_key") != "")).select(MERGED_LINES.names)
    warehouse, part = Warehouse(spark, output), F.pmod(F.xxhash64(*MERGE_KEY), F.lit(parts)).cast("int")

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Repeats of a key within the batch are reduced where they are read, before rows meet those of the table.
        changes = _last_per_key(batch).withColumn("part", part).persist()
        touched = [row[0] for row in changes.select("part").distinct().collect()]
        stored = warehouse.read_parts("feed", "order_lines", MERGED_LINES, "part", touched).withColumn("part", part)
        merged = _last_per_key(changes.unionByName(stored).repartition("part"), "part")
        written = warehouse.replace_parts(merged, "feed", "order_lines", f"batch-{batch_id}", "part")
        warehouse.commit([written] if written else [], f"batch-{batch_id}")
        changes.unpersist()

    with _partitions(spark, MERGE_PARTS):
        return _start(keyed.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), trigger)


def read_upsert(spark: SparkSession, output: str) -> DataFrame:
    """The merged table as of the last finished batch: one row per order and product."""
    return Warehouse(spark, output).read_parts("feed", "order_lines", MERGED_LINES, "part").drop("arrived_at")
