"""The star schema as views: the rows of the stored tables, and always those of the latest load."""

import pytest
from pyspark.sql import functions as F

from brickyard.plans import loads, views
from brickyard.schemas import GOLD
from brickyard.sources.warehouse import Warehouse


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_views_show_the_rows_of_the_gold_tables(spark, data_root, tmp_path, data):
    root, folder = str(tmp_path / "wh"), f"{data_root}/{data}"
    columns = views.gold_views(spark, folder, root).collect()
    for name in GOLD:
        assert [(r.column_name, r.data_type) for r in columns if r.view_name == name] == [(f.name, f.dataType.simpleString()) for f in GOLD[name].fields]
    loads.gold_publish(spark, folder, root)
    warehouse = Warehouse(spark, root)
    for name, key in (("dim_customers", "customer_key"), ("dim_products", "product_key")):
        view, table = spark.table(f"gold_views.{name}"), warehouse.read("gold", name)
        n = table.count()
        assert view.count() == n and view.agg(F.min(key), F.max(key), F.count_distinct(key)).first()[:] == (1, n, n)
        assert view.drop(key).exceptAll(table.drop(key)).isEmpty()
        order = ["customer_id"] if name == "dim_customers" else ["start_date", "product_number"]
        assert view.select(key, *order).exceptAll(table.select(key, *order)).isEmpty()
    fact, table = spark.table("gold_views.fact_sales"), warehouse.read("gold", "fact_sales")
    assert fact.count() == table.count() and fact.drop("product_key", "customer_key").exceptAll(table.drop("product_key", "customer_key")).isEmpty()
    assert fact.join(spark.table("gold_views.dim_products"), "product_key", "left_anti").filter("product_key is not null").isEmpty()


def test_a_later_load_shows_at_once(spark, sf_small, tmp_path):
    root = str(tmp_path / "wh")
    views.gold_views(spark, sf_small, root)
    before = spark.table("gold_views.fact_sales").count()
    warehouse = Warehouse(spark, root)
    loads.full_refresh(warehouse.read("silver", "crm_sales_details").limit(10), warehouse, "silver", "crm_sales_details", "later")
    warehouse.register("silver", "crm_sales_details")
    assert 10 <= spark.table("gold_views.fact_sales").count() < before
