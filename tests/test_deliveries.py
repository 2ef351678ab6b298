"""Daily deliveries: every valid line is added once, re-deliveries add nothing, and history isn't rewritten."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from brickyard.plans import deliveries, loads
from brickyard.plans.gold import build_fact_sales
from brickyard.plans.silver import sales_rules
from brickyard.schemas import FEED_LINES
from brickyard.sources.extracts import read_feed_lines
from brickyard.sources.feed import classify_lines
from brickyard.sources.warehouse import Warehouse

HEADER = "sls_ord_num,sls_prd_key"


def delivered(spark, files):
    """Made-up files: {name: (day of arrival, data lines)}."""
    rows = [(name, i, dt.datetime(2026, 7, day), line) for name, (day, lines) in files.items() for i, line in enumerate([HEADER, *lines], 1)]
    columns = ["file_name", "line_no", "arrived_at", "line"]
    return spark.createDataFrame([tuple(dict(zip(columns, r, strict=True))[c] for c in FEED_LINES.names) for r in rows], FEED_LINES)


@pytest.fixture(scope="module")
def root(spark, data_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    loads.gold_publish(spark, os.path.join(data_root, "sf0.001"), root)
    return root


def test_files_are_taken_in_once(spark, root):
    def line(order):
        return f"{order},P,1,20260701,20260702,20260703,10,2,5"

    warehouse = Warehouse(spark, root)
    before = warehouse.read("gold", "fact_sales").count()
    files = {"b.csv": (1, [line("X1"), line("X2"), "bad"]), "a_resend.csv": (2, [line("X1") + "\r", line("X2") + "\r", "bad\r"]),
             "c.csv": (3, [line("X2"), line("X1"), "bad"]), "empty.csv": (4, []), "empty2.csv": (5, [])}
    deliveries.take_in(spark, warehouse, delivered(spark, files), "one")
    audit = {r.file_name: (r.new, r.loaded_lines, r.rejected_lines) for r in warehouse.read("audit", "sales_deliveries").collect()}
    assert audit == {"b.csv": (True, 2, 1), "a_resend.csv": (False, 2, 1), "c.csv": (True, 2, 1), "empty.csv": (True, 0, 0), "empty2.csv": (False, 0, 0)}
    assert warehouse.read("quarantine", "sales_deliveries").count() == 2
    for again in ("two", "three"):
        deliveries.take_in(spark, Warehouse(spark, root), delivered(spark, files | {"renamed.csv": files["b.csv"]}), again)
    warehouse = Warehouse(spark, root)
    assert warehouse.read("gold", "fact_sales").count() == spark.table("gold.fact_sales").count() == before + 4
    assert spark.table("silver.crm_sales_details").filter("sls_ord_num in ('X1', 'X2')").count() == 4
    # The first version's folder is still part of the table, as it was.
    versions = [r.version for r in warehouse.commits().filter("layer = 'gold' and table_name = 'fact_sales'").orderBy("seq").collect()]
    assert all(v.split(",")[0] == versions[0] for v in versions)


def test_lines_are_parsed_once(spark, root, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def seen(_):
        parsed.add(1)
        return True

    files = delivered(spark, {"once.csv": (8, ["Z1,P,1,20260701,20260702,20260703,10,2,5", "bad"])})
    monkeypatch.setattr(deliveries, "classify_lines", lambda lines: classify_lines(lines.filter(seen("line"))))
    deliveries.take_in(spark, Warehouse(spark, root), files, "once")
    assert parsed.value == 3


def test_a_stopped_run_leaves_nothing(spark, root, monkeypatch):
    files = delivered(spark, {"late.csv": (9, ["Y1,P,1,20260701,20260702,20260703,10,2,5"])})
    count = Warehouse(spark, root).read("gold", "fact_sales").count()
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            deliveries.take_in(spark, Warehouse(spark, root), files, "stopped")
    assert Warehouse(spark, root).read("gold", "fact_sales").count() == count
    deliveries.take_in(spark, Warehouse(spark, root), files, "again")
    assert Warehouse(spark, root).read("gold", "fact_sales").count() == count + 1


def test_the_fact_equals_one_built_from_all_lines(spark, sf_small, tmp_path):
    root = str(tmp_path / "wh")
    loads.gold_publish(spark, sf_small, root)
    found = deliveries.warehouse_daily_update(spark, sf_small, root)
    warehouse = Warehouse(spark, root)
    lines = classify_lines(read_feed_lines(spark, sf_small)).filter("status = 'loaded' and file_name not like '%resend%'")
    silver = lines.select("file_name", *sales_rules())
    added = build_fact_sales(silver, warehouse.read("gold", "dim_products"), warehouse.read("gold", "dim_customers"), lineage=["file_name"])
    assert found.filter("file_name is not null").exceptAll(added).isEmpty()
    assert found.groupBy(F.col("file_name").isNull()).count().count() == 2
    assert found.filter("file_name is not null").count() == added.count()
