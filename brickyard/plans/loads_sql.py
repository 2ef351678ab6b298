"""Expected-result SQL (DuckDB dialect) for the rows each load job writes."""

_SOURCES = ["crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"]

BRONZE_LOAD_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in _SOURCES)
