"""Warehouse jobs: full refresh, resume after a stop, failure isolation, publication and CSV input."""

import os

import pytest
from pyspark.sql import functions as F

from brickyard.plans import loads
from brickyard.schemas import SOURCE_TABLES
from brickyard.sources.warehouse import Warehouse


def _table_rows(spark, wh, layer, name):
    return sorted(map(tuple, wh.read(layer, name).collect()), key=repr)


def test_refresh_twice_gives_identical_tables(spark, sf_small, tmp_path):
    root = str(tmp_path / "wh")
    first = {(r.layer, r.table_name): r.rows for r in loads.warehouse_refresh(spark, sf_small, root=root).collect()}
    wh = Warehouse(spark, root)
    before = {(l, n): _table_rows(spark, wh, l, n) for l, n in first}
    second = {(r.layer, r.table_name): r.rows
              for r in loads.warehouse_refresh(spark, sf_small, root=root, run_id="second").collect()}
    assert first == second
    assert len(first) == 15
    after = {(l, n): _table_rows(spark, wh, l, n) for l, n in first}
    assert before == after
    # Every published fact key resolves in the dimensions published with it.
    fact = wh.read("gold", "fact_sales")
    for key, dim in (("product_key", "dim_products"), ("customer_key", "dim_customers")):
        missing = fact.filter(F.col(key).isNotNull()).join(wh.read("gold", dim), key, "left_anti")
        assert missing.count() == 0
    report = wh.read("quality", "quality_report")
    assert report.count() == 14


def test_bronze_keeps_every_value(spark, sf_small, tmp_path):
    root = str(tmp_path / "wh")
    rows = {r.table_name: r.rows for r in loads.bronze_load(spark, sf_small, root=root).collect()}
    wh = Warehouse(spark, root)
    for name in SOURCE_TABLES:
        src = spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
        assert rows[name] == src.count()
        assert wh.read("bronze", name).exceptAll(src).count() == 0


def test_restart_resumes_and_ends_like_one_run(spark, sf_small, tmp_path, monkeypatch):
    root = str(tmp_path / "wh")
    calls = {"n": 0}
    original = loads.publish_gold

    def stop_before_gold(*args, **kwargs):
        calls["n"] += 1
        raise KeyboardInterrupt("stopped")  # simulated stop in the middle of the run

    monkeypatch.setattr(loads, "publish_gold", stop_before_gold)
    with pytest.raises(KeyboardInterrupt):
        loads.warehouse_refresh(spark, sf_small, root=root, run_id="r1")
    wh = Warehouse(spark, root)
    assert wh.exists("silver", "crm_sales_details") and not wh.exists("gold", "fact_sales")
    monkeypatch.setattr(loads, "publish_gold", original)
    resumed = {(r.layer, r.table_name): r.rows
               for r in loads.warehouse_refresh(spark, sf_small, root=root, run_id="r1").collect()}
    clean_root = str(tmp_path / "clean")
    clean = {(r.layer, r.table_name): r.rows
             for r in loads.warehouse_refresh(spark, sf_small, root=clean_root, run_id="r1").collect()}
    assert resumed == clean
    # Bronze and silver were not rewritten by the resumed run.
    commits = wh.commits().filter("layer = 'bronze'").groupBy("table_name").count().collect()
    assert all(r["count"] == 1 for r in commits)


def test_failed_table_is_audited_and_others_stay_readable(spark, sf_small, tmp_path, monkeypatch):
    root = str(tmp_path / "wh")
    loads.bronze_load(spark, sf_small, root=root, run_id="ok")
    wh = Warehouse(spark, root)
    from brickyard.plans import silver as silver_mod

    def broken(raw, as_of):
        raise ValueError("broken rule")  # simulated failure of one table

    monkeypatch.setitem(silver_mod.BUILDERS, "erp_loc_a101", broken)
    with pytest.raises(RuntimeError):
        loads.silver_load(spark, sf_small, root=root, run_id="bad")
    assert wh.exists("silver", "crm_cust_info")
    assert not wh.exists("silver", "erp_loc_a101")
    audit = wh.audit().filter("run_id = 'bad'").collect()
    failed = {(r.table_name, r.status) for r in audit if r.status == "failed"}
    assert ("erp_loc_a101", "failed") in failed and (None, "failed") in failed


def test_over_long_text_stays_in_silver_and_is_copied_to_quarantine(spark, sf_small, tmp_path):
    root = str(tmp_path / "wh")
    loads.silver_load(spark, sf_small, root=root)
    wh = Warehouse(spark, root)
    too_long = (F.char_length("cst_firstname") > 50) | (F.char_length("cst_lastname") > 50)
    copies = wh.read("quarantine", "crm_cust_info")
    assert wh.read("silver", "crm_cust_info").filter(too_long).count() == copies.count()
    assert copies.filter(F.col("reason").contains("longer than 50")).count() == copies.count()


def _copy_extracts(spark, source, target, changed=None):
    for name in SOURCE_TABLES:
        table = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        (changed or {}).get(name, lambda t: t)(table).write.parquet(f"{target}/{name}.parquet")
    return str(target)


def test_every_refresh_reads_its_sources_again(spark, sf_small, tmp_path):
    root = str(tmp_path / "wh")
    one = _copy_extracts(spark, sf_small, tmp_path / "one")
    # The second delivery is cut down for the test.
    two = _copy_extracts(spark, sf_small, tmp_path / "two", {"erp_loc_a101": lambda t: t.limit(10), "crm_sales_details": lambda t: t.limit(50)})
    loads.warehouse_refresh(spark, one, root=root)
    rows = {(r.layer, r.table_name): r.rows for r in loads.warehouse_refresh(spark, two, root=root).collect()}
    assert rows["bronze", "erp_loc_a101"] == rows["silver", "erp_loc_a101"] == 10
    assert rows["silver", "crm_sales_details"] == 50
    assert spark.table("gold.fact_sales").count() == rows["gold", "fact_sales"] == Warehouse(spark, root).read("gold", "fact_sales").count()
    audit = loads.load_audit(spark, two, root=root)
    assert audit.count() == audit.select("layer", "table_name").distinct().count() == 14


def test_renamed_source_column_is_refused(spark, sf_small, tmp_path):
    source = _copy_extracts(spark, sf_small, tmp_path / "in", {"erp_loc_a101": lambda t: t.withColumnRenamed("cntry", "country")})
    with pytest.raises(ValueError, match="erp_loc_a101"):
        loads.bronze_load(spark, source, root=str(tmp_path / "wh"))


def test_table_definitions(spark, sf_small, tmp_path):
    out = loads.warehouse_table_definitions(spark, sf_small, root=str(tmp_path / "wh"))
    rows = {(r.layer, r.table_name, r.position): (r.column_name, r.data_type) for r in out.collect()}
    assert rows[("silver", "crm_prd_info", 2)] == ("cat_id", "string")
    assert rows[("silver", "crm_cust_info", 8)] == ("dwh_create_date", "timestamp_ntz")
    assert rows[("bronze", "crm_sales_details", 4)] == ("sls_order_dt", "int")
    assert spark.table("silver.crm_sales_details").count() == 0
    assert "gold" in [d.name for d in spark.catalog.listDatabases()]


CSV_HEADER = "ID,CAT,SUBCAT,MAINTENANCE"


def test_csv_extract_loads_by_position_and_keeps_rejects(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    # Made-up extract: CRLF endings, a literal quote, padding, then short and long rows, no final newline.
    text = "\r\n".join([CSV_HEADER, 'AC_BR,Accessories,Bike "Racks",Yes', "AC_BS,Accessories ,Bottles,No",
                        "AC_XX,Short", "AC_YY,a,b,c,d", "AC_HE,Accessories,Helmets,Yes"])
    (folder / "erp_px_cat_g1v2.csv").write_bytes(text.encode())
    wh = Warehouse(spark, str(tmp_path / "wh"))
    written = loads.load_bronze_from_csv(spark, {"erp_px_cat_g1v2": str(folder / "erp_px_cat_g1v2.csv")}, wh, "r")
    assert written["erp_px_cat_g1v2"].rows == 3
    rows = {r.id: r for r in wh.read("bronze", "erp_px_cat_g1v2").collect()}
    assert rows["AC_BR"].subcat == 'Bike "Racks"'
    assert rows["AC_BS"].cat == "Accessories "
    assert wh.read("bronze_rejects", "erp_px_cat_g1v2").count() == 2
    with pytest.raises(RuntimeError):
        loads.load_bronze_from_csv(spark, {"erp_px_cat_g1v2": str(folder / "erp_px_cat_g1v2.csv")}, wh, "strict",
                                   max_errors=1)


def test_feed_load_publishes_lines_rejects_and_file_audit(spark, sf_small, tmp_path):
    root = str(tmp_path / "wh")
    written = loads.load_sales_feed(spark, sf_small, root)
    wh = Warehouse(spark, root)
    lines = wh.read("bronze", "sales_feed_lines")
    rejects = wh.read("quarantine", "sales_feed_lines")
    files = wh.read("audit", "sales_feed_files")
    assert written["sales_feed_lines"].rows == lines.count()
    totals = files.agg(F.sum("total_lines"), F.sum("loaded_lines"), F.sum("rejected_lines"), F.count("*")).first()
    feed_rows = spark.read.parquet(os.path.join(sf_small, "sales_feed_lines.parquet")).count()
    assert totals[0] == feed_rows
    assert totals[1] == lines.count() and totals[2] == rejects.count()
    assert totals[0] == totals[1] + totals[2] + totals[3]


def test_customer_history_is_published_with_one_current_row_per_customer(spark, sf_small, tmp_path):
    root = str(tmp_path / "wh")
    loads.publish_customer_history(spark, sf_small, root)
    history = Warehouse(spark, root).read("gold", "customer_history")
    per_customer = history.groupBy("cst_id").agg(F.sum(F.col("is_current").cast("int")).alias("current"))
    assert per_customer.filter("current != 1").count() == 0
