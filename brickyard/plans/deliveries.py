"""Daily deliveries: new sales files are added to the stored silver order lines and sales fact, whose history is not touched.

A file counts as delivered before if its data lines equal those of an earlier one, whatever its name. Everything that a run adds is published
in one commit, together with a row per file, so a run that stops half-way leaves nothing behind, and the next one takes the same files in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brickyard.operators.ordering import key_sequence
from brickyard.operators.relational import broadcast_if_small
from brickyard.plans.common import DEFAULT_AS_OF, load_time
from brickyard.plans.feed import file_summary
from brickyard.plans.gold import build_fact_sales
from brickyard.plans.loads import new_run_id, refresh
from brickyard.plans.silver import cleanse_sales
from brickyard.schemas import GOLD, LOAD_TIME_COLUMN
from brickyard.session import checkpointed, scratch_path, staged
from brickyard.sources.extracts import read_feed_lines
from brickyard.sources.feed import HEADER_LINE_NO, classify_lines, rejected_lines, strip_carriage_return
from brickyard.sources.warehouse import Warehouse


def file_contents(lines: DataFrame) -> DataFrame:
    """Per delivery file its first ``arrived_at`` and ``content``, which is equal for files with the same data lines in the same order.

    Lines are hashed with their position and the hashes added up, so a file of any size is reduced where its lines are read.
    """
    data = lines.filter(F.col("line_no") != HEADER_LINE_NO).select("file_name", "line_no", strip_carriage_return(F.col("line")).alias("text"))
    placed = key_sequence(data, ["file_name"], ["line_no", "text"], number="position")
    sums = [F.sum(F.xxhash64(F.lit(salt), "position", "text").cast("decimal(38,0)")).cast("string") for salt in (1, 2)]
    contents = placed.groupBy("file_name").agg(F.concat_ws(" ", F.count("position"), *sums).alias("content"))
    files = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at"))
    return files.join(contents, "file_name", "left").fillna("", "content")


def take_in(spark: SparkSession, warehouse: Warehouse, lines: DataFrame, run_id: str, as_of=DEFAULT_AS_OF) -> None:
    """Add the files of ``lines`` that were not delivered before to the stored tables.

    Valid lines go to ``silver.crm_sales_details`` and ``gold.fact_sales``, refused ones with their reason to
    ``quarantine.sales_deliveries``; ``audit.sales_deliveries`` gets a row per file, re-deliveries marked.
    """
    files = file_contents(lines)
    first = F.row_number().over(Window.partitionBy("content").orderBy("arrived_at", "file_name")) == 1  # a row per file
    files = files.withColumn("new", first)
    if warehouse.exists("audit", "sales_deliveries"):
        known = warehouse.read("audit", "sales_deliveries").select("content").distinct().withColumn("known", F.lit(True))
        files = files.join(known, "content", "left").withColumn("new", F.col("new") & F.col("known").isNull()).drop("known")
    files = checkpointed(files)
    classified = staged(classify_lines(lines), "delivered-lines")  # parsing a line costs more than reading it back
    summary = file_summary(classified).drop("arrived_at").join(files, "file_name")
    added = classified.join(broadcast_if_small(files.filter("new").select("file_name")), "file_name", "left_semi")
    sales = cleanse_sales(added.filter("status = 'loaded'"), "file_name").withColumn(LOAD_TIME_COLUMN, load_time(as_of))
    dimensions = [warehouse.read("gold", name) for name in ("dim_products", "dim_customers")]
    silver = warehouse.append(sales, "silver", "crm_sales_details", run_id)
    warehouse.commit([
        silver,
        warehouse.append(build_fact_sales(warehouse.read_added(silver, sales.schema), *dimensions, lineage=["file_name"]), "gold", "fact_sales", run_id),
        warehouse.append(rejected_lines(added), "quarantine", "sales_deliveries", run_id),
        warehouse.append(summary.withColumn("run_id", F.lit(run_id)), "audit", "sales_deliveries", run_id),
    ], run_id)
    for layer, name in (("silver", "crm_sales_details"), ("gold", "fact_sales")):
        warehouse.register(layer, name)


def warehouse_daily_update(spark: SparkSession, source_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF, run_id: str | None = None) -> DataFrame:
    """Take the delivery files into the warehouse under ``root``, refreshed first if it has no sales fact, and return the whole fact.

    ``file_name`` is the file that brought a line, NULL for lines of the extracts.
    """
    root = root or scratch_path(spark, "warehouse")
    if not Warehouse(spark, root).exists("gold", "fact_sales"):
        refresh(spark, source_dir, root, as_of)
    warehouse = Warehouse(spark, root)
    take_in(spark, warehouse, read_feed_lines(spark, source_dir), run_id or new_run_id(as_of), as_of)
    return warehouse.read("gold", "fact_sales", T.StructType([*GOLD["fact_sales"].fields, T.StructField("file_name", T.StringType())]))
