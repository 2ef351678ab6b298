"""Warehouse jobs: table definitions, bronze, silver and gold loads, the audit trail and the full refresh.

Every load is a full refresh published through the warehouse commit log (see
:mod:`brickyard.sources.warehouse`): a table is rewritten into a new version folder
and becomes visible only once complete. The six tables of a layer are
independent Spark jobs and run concurrently. A table that fails is audited with
its error, the other tables of the layer are still published, and the layer then
raises.

Every call is a run of its own unless the caller names one with ``run_id``. Restarting a
stopped run with the same ``run_id`` resumes it: tables the run already published
are kept, the rest are rewritten, so the result equals one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brickyard.plans.checks import report
from brickyard.plans.common import DEFAULT_AS_OF, as_of_timestamp
from brickyard.plans.gold import Star, build_dim_customers, build_dim_products, build_fact_sales
from brickyard.plans.layers import Layers
from brickyard.plans.silver import BUILDERS, silver_table
from brickyard.schemas import BRONZE, GOLD, MAX_TEXT_LENGTH, SILVER, SOURCE_TABLES
from brickyard.session import scratch_path
from brickyard.sources.extracts import read_delimited, read_extract
from brickyard.sources.warehouse import Warehouse, Written, full_refresh

LAYER_ROWS_SCHEMA = "table_name string, rows bigint"


def new_run_id(as_of) -> str:
    """A new name for each run, so that every load reads its sources again."""
    return f"{as_of_timestamp(as_of):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _fresh_root(spark: SparkSession, root: str | None) -> str:
    return root or scratch_path(spark, "warehouse")


def _seconds(start: dt.datetime, end: dt.datetime) -> int:
    return int((end - start).total_seconds())


def _run_tables(warehouse: Warehouse, layer: str, run_id: str,
                jobs: dict[str, Callable[[], DataFrame]], parallel: bool = True) -> dict[str, Written]:
    """Write and publish each table of a layer, audit every table and the layer, raise if any failed."""
    layer_start = dt.datetime.now()
    results: dict[str, Written] = {}
    audit: list[tuple] = []
    errors: dict[str, str] = {}

    def one(name: str):
        start = dt.datetime.now()
        done = warehouse.committed(layer, name, run_id)
        try:
            if done is None:
                done = warehouse.write(jobs[name](), layer, name, run_id)
                warehouse.commit([done], run_id)
            warehouse.register(layer, name)
            end = dt.datetime.now()
            return name, done, (run_id, layer, name, done.rows, "ok", None, start, end, _seconds(start, end))
        except Exception as err:  # audited, then re-raised for the layer
            end = dt.datetime.now()
            return name, err, (run_id, layer, name, None, "failed", str(err), start, end, _seconds(start, end))

    names = list(jobs)
    if parallel and len(names) > 1:
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            outcomes = list(pool.map(one, names))
    else:
        outcomes = [one(n) for n in names]
    for name, outcome, row in outcomes:
        audit.append(row)
        if isinstance(outcome, Written):
            results[name] = outcome
        else:
            errors[name] = str(outcome)
    layer_end = dt.datetime.now()
    status = "failed" if errors else "ok"
    error = "; ".join(f"{n}: {e}" for n, e in errors.items()) or None
    total = sum(w.rows for w in results.values())
    audit.append((run_id, layer, None, total, status, error, layer_start, layer_end,
                  _seconds(layer_start, layer_end)))
    warehouse.append_audit(audit)
    if errors:
        raise RuntimeError(f"{layer} load failed for {sorted(errors)}: {error}")
    return results


def _rows_frame(spark: SparkSession, written: dict[str, Written]) -> DataFrame:
    return spark.createDataFrame([(n, int(w.rows)) for n, w in written.items()], LAYER_ROWS_SCHEMA)


# -- table definitions ---------------------------------------------------------------------------
def define_tables(spark: SparkSession, root: str, run_id: str = "definition") -> DataFrame:
    """Create the layer namespaces and empty, declared bronze and silver tables (replacing earlier ones)."""
    warehouse = Warehouse(spark, root)
    targets = [(layer, schemas, name) for layer, schemas in (("bronze", BRONZE), ("silver", SILVER))
               for name in SOURCE_TABLES]

    def define(target):
        layer, schemas, name = target
        return warehouse.write(spark.createDataFrame([], schemas[name]), layer, name, run_id)

    with ThreadPoolExecutor(max_workers=len(targets)) as pool:
        written = list(pool.map(define, targets))
    warehouse.commit(written, run_id)
    for layer in ("bronze", "silver", "gold"):
        warehouse.create_namespace(layer)
    for w in written:
        warehouse.register(w.layer, w.table_name)
    rows = []
    for layer in ("bronze", "silver"):
        for name in SOURCE_TABLES:
            stored = warehouse.read(layer, name).schema
            for pos, field in enumerate(stored.fields, start=1):
                rows.append((layer, name, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "layer string, table_name string, position int, column_name string, data_type string")


def check_extract_schemas(spark: SparkSession, source_dir: str) -> None:
    """Raise an error when a delivered extract's columns or types differ from the declared bronze schema.

    Reads only the files' schema metadata.
    """
    from brickyard.sources.extracts import extract_path

    for name in SOURCE_TABLES:
        delivered = [(f.name, f.dataType.simpleString()) for f in spark.read.parquet(extract_path(source_dir, name))
                     .schema.fields]
        declared = [(f.name, f.dataType.simpleString()) for f in BRONZE[name].fields]
        if delivered != declared:
            raise ValueError(f"{name}: delivered columns {delivered} differ from the declared {declared}")


def warehouse_table_definitions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Define the warehouse (namespaces and empty declared tables) and list every defined column.

    The declared bronze schemas are first checked against the delivered extracts in ``source_dir``.
    """
    check_extract_schemas(spark, source_dir)
    return define_tables(spark, _fresh_root(spark, root))


# -- bronze --------------------------------------------------------------------------------------
def load_bronze(spark: SparkSession, source_dir: str, warehouse: Warehouse, run_id: str) -> dict[str, Written]:
    """Copy the six raw extracts into bronze, typed and otherwise untouched.

    An extract whose columns differ from the declared ones is refused before anything is written.
    """
    check_extract_schemas(spark, source_dir)
    jobs = {name: (lambda n=name: read_extract(spark, source_dir, n)) for name in SOURCE_TABLES}
    return _run_tables(warehouse, "bronze", run_id, jobs)


def load_bronze_from_csv(spark: SparkSession, csv_paths: dict[str, str], warehouse: Warehouse, run_id: str,
                         max_errors: int | None = None) -> dict[str, Written]:
    """Load delimited extracts into bronze, binding columns by position to the declared schemas.

    Lines that can't be loaded are kept in the ``bronze_rejects`` layer, as delivered and with the reason. They never
    stop the load, unless ``max_errors`` sets a number that a table may have.
    """
    def job(name: str) -> DataFrame:
        lines = read_delimited(spark, csv_paths[name], BRONZE[name])
        rejects = lines.filter("reason is not null").select(F.lit(name).alias("table_name"), "line", "reason")
        written = warehouse.write(rejects, "bronze_rejects", name, run_id)
        warehouse.commit([written], run_id)
        if max_errors is not None and written.rows > max_errors:
            raise ValueError(f"{name}: {written.rows} rejected rows, more than the {max_errors} allowed")
        return lines.filter("reason is null").select(BRONZE[name].names)

    jobs = {name: (lambda n=name: job(n)) for name in csv_paths}
    return _run_tables(warehouse, "bronze", run_id, jobs)


def bronze_load_from_csv(spark: SparkSession, csv_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF,
                         run_id: str | None = None, max_errors: int | None = None) -> DataFrame:
    """Load ``<csv_dir>/<table>.csv`` (files or folders) into bronze tables.

    Returns each table's loaded and rejected lines, and the NULLs in all its loaded rows.
    """
    run_id = run_id or new_run_id(as_of)
    warehouse = Warehouse(spark, _fresh_root(spark, root))
    paths = {name: f"{csv_dir.rstrip('/')}/{name}.csv" for name in SOURCE_TABLES}
    written = load_bronze_from_csv(spark, paths, warehouse, run_id, max_errors)
    rows = []
    for name, table in written.items():
        missing = sum((F.count_if(F.col(c).isNull()) for c in BRONZE[name].names), F.lit(0))
        rows.append((name, table.rows, warehouse.committed("bronze_rejects", name, run_id).rows,
                     warehouse.read("bronze", name).agg(missing).first()[0]))
    return spark.createDataFrame(rows, "table_name string, rows_loaded bigint, rows_rejected bigint, null_values bigint")


def bronze_load(spark: SparkSession, source_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF,
                run_id: str | None = None) -> DataFrame:
    """Load the six raw extracts into bronze tables by full refresh; rows written per table."""
    warehouse = Warehouse(spark, _fresh_root(spark, root))
    return _rows_frame(spark, load_bronze(spark, source_dir, warehouse, run_id or new_run_id(as_of)))


# -- silver --------------------------------------------------------------------------------------
def over_long_rows(df: DataFrame, max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Rows with a text longer than the typed columns of other systems hold, with the ``reason``."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    reason = F.concat_ws(", ", *[F.when(F.char_length(c) > max_length, F.lit(f"{c} longer than {max_length}"))
                                 for c in texts])
    return df.withColumn("reason", reason).filter(F.col("reason") != "")


def load_silver(spark: SparkSession, warehouse: Warehouse, run_id: str, as_of) -> dict[str, Written]:
    """Cleanse each bronze table into silver; rows with over-long text are also copied to the quarantine layer.

    Silver keeps every row. The copies are taken from the written table, so each table is built once.
    """
    return _write_silver(warehouse, run_id, {n: warehouse.read("bronze", n) for n in SOURCE_TABLES}, as_of)


def _write_silver(warehouse: Warehouse, run_id: str, raw: dict[str, DataFrame], as_of) -> dict[str, Written]:
    jobs = {name: (lambda n=name: BUILDERS[n](raw[n], as_of)) for name in raw}
    written = _run_tables(warehouse, "silver", run_id, jobs)

    def quarantine(name: str) -> None:
        if warehouse.committed("quarantine", name, run_id) is None:
            copies = warehouse.write(over_long_rows(warehouse.read("silver", name)), "quarantine", name, run_id)
            warehouse.commit([copies], run_id)

    with ThreadPoolExecutor(max_workers=len(raw)) as pool:
        list(pool.map(quarantine, raw))
    return written


def _silver_table(spark: SparkSession, source_dir: str, name: str, root: str | None, as_of, run_id: str | None) -> DataFrame:
    warehouse = Warehouse(spark, _fresh_root(spark, root))
    _write_silver(warehouse, run_id or new_run_id(as_of), {name: read_extract(spark, source_dir, name)}, as_of)
    return warehouse.read("silver", name)


def silver_customers(spark: SparkSession, source_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF, run_id: str | None = None) -> DataFrame:
    """Refresh the stored CRM customers, the latest record per customer id, and return them."""
    return _silver_table(spark, source_dir, "crm_cust_info", root, as_of, run_id)


def silver_products(spark: SparkSession, source_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF, run_id: str | None = None) -> DataFrame:
    """Refresh the stored product versions, with rebuilt end dates, and return them."""
    return _silver_table(spark, source_dir, "crm_prd_info", root, as_of, run_id)


def silver_sales(spark: SparkSession, source_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF, run_id: str | None = None) -> DataFrame:
    """Refresh the stored order lines, none of which is dropped, and return them."""
    return _silver_table(spark, source_dir, "crm_sales_details", root, as_of, run_id)


def silver_demographics(spark: SparkSession, source_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF, run_id: str | None = None) -> DataFrame:
    """Refresh the stored ERP demographics, repeats included, and return them."""
    return _silver_table(spark, source_dir, "erp_cust_az12", root, as_of, run_id)


def silver_locations(spark: SparkSession, source_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF, run_id: str | None = None) -> DataFrame:
    """Refresh the stored ERP locations, repeats included, and return them."""
    return _silver_table(spark, source_dir, "erp_loc_a101", root, as_of, run_id)


def silver_categories(spark: SparkSession, source_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF, run_id: str | None = None) -> DataFrame:
    """Refresh the stored product categories and return them."""
    return _silver_table(spark, source_dir, "erp_px_cat_g1v2", root, as_of, run_id)


def silver_load(spark: SparkSession, source_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF,
                run_id: str | None = None) -> DataFrame:
    """Refresh the six silver tables from bronze with one load time; rows written per table.

    Without a ``root`` holding bronze tables, a fresh warehouse is created and bronze
    is loaded from ``source_dir`` first.
    """
    run_id = run_id or new_run_id(as_of)
    warehouse = Warehouse(spark, _fresh_root(spark, root))
    if not all(warehouse.exists("bronze", n) for n in SOURCE_TABLES):
        load_bronze(spark, source_dir, warehouse, run_id)
    return _rows_frame(spark, load_silver(spark, warehouse, run_id, as_of))


# -- gold ----------------------------------------------------------------------------------------
def publish_gold(spark: SparkSession, warehouse: Warehouse, run_id: str) -> dict[str, Written]:
    """Build the star from published silver tables and publish its three tables in one commit; a failure is audited."""
    done = {n: warehouse.committed("gold", n, run_id) for n in GOLD}
    if all(done.values()):
        return done
    start = dt.datetime.now()
    try:
        written = _write_star(spark, warehouse, {name: warehouse.read("silver", name) for name in SOURCE_TABLES}, run_id)
    except Exception as err:
        end = dt.datetime.now()
        warehouse.append_audit([(run_id, "gold", None, None, "failed", str(err), start, end, _seconds(start, end))])
        raise
    end = dt.datetime.now()
    warehouse.append_audit([(run_id, "gold", n, w.rows, "ok", None, start, end, _seconds(start, end))
                            for n, w in written.items()])
    return written


def _write_star(spark: SparkSession, warehouse: Warehouse, silver: dict[str, DataFrame], run_id: str) -> dict[str, Written]:
    customers = build_dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    products = build_dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"])
    written = {
        "dim_customers": warehouse.write(customers, "gold", "dim_customers", run_id),
        "dim_products": warehouse.write(products, "gold", "dim_products", run_id),
    }
    # The fact is built from the dimensions as written, so its keys resolve in the published dimensions.
    fact = build_star_fact(spark, warehouse, silver, written)
    written["fact_sales"] = warehouse.write(fact, "gold", "fact_sales", run_id)
    warehouse.commit(list(written.values()), run_id)
    for name in written:
        warehouse.register("gold", name)
    return written


def build_star_fact(spark: SparkSession, warehouse: Warehouse, silver: dict[str, DataFrame],
                    dims: dict[str, Written]) -> DataFrame:
    products = spark.read.parquet(warehouse.version_path("gold", "dim_products", dims["dim_products"].version))
    customers = spark.read.parquet(warehouse.version_path("gold", "dim_customers", dims["dim_customers"].version))
    return build_fact_sales(silver["crm_sales_details"], products, customers)


def gold_publish(spark: SparkSession, source_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF,
                 run_id: str | None = None) -> DataFrame:
    """Build and publish the customer and product dimensions and the sales fact together."""
    run_id = run_id or new_run_id(as_of)
    warehouse = Warehouse(spark, _fresh_root(spark, root))
    if not all(warehouse.exists("silver", n) for n in SOURCE_TABLES):
        if not all(warehouse.exists("bronze", n) for n in SOURCE_TABLES):
            load_bronze(spark, source_dir, warehouse, run_id)
        load_silver(spark, warehouse, run_id, as_of)
    return _rows_frame(spark, publish_gold(spark, warehouse, run_id))


def _dimension(spark: SparkSession, source_dir: str, name: str, sources: list[str], build: Callable[..., DataFrame],
               root: str | None, as_of, run_id: str | None) -> DataFrame:
    """Store one dimension, built from its extracts, and return it as stored."""
    warehouse = Warehouse(spark, _fresh_root(spark, root))
    jobs = {name: lambda: build(*[silver_table(spark, source_dir, n, as_of) for n in sources])}
    _run_tables(warehouse, "gold", run_id or new_run_id(as_of), jobs)
    return warehouse.read("gold", name)


def dim_customers(spark: SparkSession, source_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF, run_id: str | None = None) -> DataFrame:
    """Refresh the stored customer dimension from the raw extracts and return it."""
    sources = ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"]
    return _dimension(spark, source_dir, "dim_customers", sources, build_dim_customers, root, as_of, run_id)


def dim_products(spark: SparkSession, source_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF, run_id: str | None = None) -> DataFrame:
    """Refresh the stored product dimension from the raw extracts and return it."""
    return _dimension(spark, source_dir, "dim_products", ["crm_prd_info", "erp_px_cat_g1v2"], build_dim_products, root, as_of, run_id)


def fact_sales(spark: SparkSession, source_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF, run_id: str | None = None) -> DataFrame:
    """Publish the star from the raw extracts, the sales fact with the dimensions that it refers to, and return the fact."""
    warehouse = Warehouse(spark, _fresh_root(spark, root))
    silver = {name: silver_table(spark, source_dir, name, as_of) for name in SOURCE_TABLES}
    _write_star(spark, warehouse, silver, run_id or new_run_id(as_of))
    return warehouse.read("gold", "fact_sales")


# -- full refresh --------------------------------------------------------------------------------
def refresh(spark: SparkSession, source_dir: str, root: str, as_of=DEFAULT_AS_OF,
            run_id: str | None = None) -> DataFrame:
    """Bronze, silver and gold loads, then the stored quality report, as one run with one clock."""
    run_id = run_id or new_run_id(as_of)
    warehouse = Warehouse(spark, root)
    bronze = load_bronze(spark, source_dir, warehouse, run_id)
    silver = load_silver(spark, warehouse, run_id, as_of)
    gold = publish_gold(spark, warehouse, run_id)
    if warehouse.committed("quality", "quality_report", run_id) is None:
        full_refresh(report(_stored_layers(spark, warehouse, source_dir, as_of)), warehouse, "quality", "quality_report", run_id)
    rows = [("bronze", n, w.rows) for n, w in bronze.items()]
    rows += [("silver", n, w.rows) for n, w in silver.items()]
    rows += [("gold", n, w.rows) for n, w in gold.items()]
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


def _stored_layers(spark: SparkSession, warehouse: Warehouse, source_dir: str, as_of) -> Layers:
    star = Star(*[warehouse.read("gold", n) for n in ("dim_customers", "dim_products", "fact_sales")])
    return Layers(spark, source_dir, as_of, bronze_tables={n: warehouse.read("bronze", n) for n in SOURCE_TABLES},
                  silver_tables={n: warehouse.read("silver", n) for n in SOURCE_TABLES}, star=star)


def quality_report(spark: SparkSession, source_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF, run_id: str | None = None) -> DataFrame:
    """Run every data-quality check and store the report as this run's table: violations and pass flag per check."""
    warehouse = Warehouse(spark, _fresh_root(spark, root))
    found = report(Layers(spark, source_dir, as_of, stage=True))
    full_refresh(found, warehouse, "quality", "quality_report", run_id or new_run_id(as_of))
    return warehouse.read("quality", "quality_report")


def warehouse_refresh(spark: SparkSession, source_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF,
                      run_id: str | None = None) -> DataFrame:
    """End-to-end refresh into ``root`` (a fresh warehouse when not given); rows per written table."""
    return refresh(spark, source_dir, _fresh_root(spark, root), as_of, run_id)


def load_audit(spark: SparkSession, source_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF,
               run_id: str | None = None) -> DataFrame:
    """Audit rows (per table and per layer) of one refresh run."""
    root = _fresh_root(spark, root)
    run_id = run_id or new_run_id(as_of)
    refresh(spark, source_dir, root, as_of, run_id)
    audit = Warehouse(spark, root).audit().filter(F.col("run_id") == run_id)
    # A resumed run has rows of several attempts: the last one counts.
    audit = audit.filter(F.col("layer").isin("bronze", "silver")).groupBy("layer", "table_name").agg(
        F.max_by(F.struct("rows_written", "status", "error", "started_at", "ended_at", "seconds"), "ended_at").alias("last"))
    return audit.select("layer", "table_name", "last.*").select(
        "layer", "table_name", "rows_written", "status", "error", "started_at", "ended_at", "seconds")


# -- other persisted tables ----------------------------------------------------------------------
def load_sales_feed(spark: SparkSession, source_dir: str, root: str, run_id: str | None = None,
                    as_of=DEFAULT_AS_OF) -> dict[str, Written]:
    """Parse the delivery files once and publish, together, the typed feed lines (bronze), the refused
    lines with their reason (quarantine) and the per-file audit of read, loaded and rejected lines."""
    from brickyard.plans.feed import file_summary
    from brickyard.session import checkpointed
    from brickyard.sources.extracts import read_feed_lines
    from brickyard.sources.feed import classify_lines, loaded_lines, rejected_lines

    run_id = run_id or new_run_id(as_of)
    warehouse = Warehouse(spark, root)
    classified = checkpointed(classify_lines(read_feed_lines(spark, source_dir)))
    written = {
        "sales_feed_lines": warehouse.write(loaded_lines(classified), "bronze", "sales_feed_lines", run_id),
        "sales_feed_rejects": warehouse.write(rejected_lines(classified), "quarantine", "sales_feed_lines", run_id),
        "sales_feed_files": warehouse.write(file_summary(classified), "audit", "sales_feed_files", run_id),
    }
    warehouse.commit(list(written.values()), run_id)
    return written


def publish_customer_history(spark: SparkSession, source_dir: str, root: str, run_id: str | None = None,
                             as_of=DEFAULT_AS_OF) -> Written:
    """Rebuild the type-2 customer history and replace the stored history table."""
    from brickyard.plans.analytics import customer_history_scd2

    run_id = run_id or new_run_id(as_of)
    warehouse = Warehouse(spark, root)
    written = warehouse.write(customer_history_scd2(spark, source_dir, as_of), "gold", "customer_history", run_id)
    warehouse.commit([written], run_id)
    return written


def customer_history(spark: SparkSession, source_dir: str, root: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Refresh the stored type-2 history of all customers and return it."""
    root = _fresh_root(spark, root)
    publish_customer_history(spark, source_dir, root, as_of=as_of)
    return Warehouse(spark, root).read("gold", "customer_history")


def feed_order_lines(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the delivery files' order lines, refused lines and audit, and return the order lines."""
    root = _fresh_root(spark, root)
    load_sales_feed(spark, source_dir, root)
    return Warehouse(spark, root).read("bronze", "sales_feed_lines")
