"""Expected-result SQL (DuckDB dialect) for the data-quality checks and the quality report."""

from brickyard.schemas import BRONZE, FEED_LINES, SILVER, SOURCE_TABLES

DQ_CUSTOMER_ID_KEYS_SQL = """
SELECT cst_id, count(*) AS row_count FROM crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
"""

DQ_PRODUCT_ID_KEYS_SQL = """
SELECT prd_id, count(*) AS row_count FROM crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
"""

DQ_DUPLICATE_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price, count(*) AS copies
FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1
"""

DQ_PADDED_TEXT_SQL = """
SELECT table_name, column_name, value, count(*) AS row_count
FROM (
    SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value FROM crm_cust_info
    UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', sls_ord_num FROM crm_sales_details
    UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
) v
WHERE value <> trim(value, ' ')
GROUP BY table_name, column_name, value
"""

DQ_BAD_COSTS_SQL = "SELECT prd_id, prd_key, prd_cost FROM crm_prd_info WHERE prd_cost IS NULL OR prd_cost < 0"

DQ_PRODUCT_DATE_ORDER_SQL = (
    "SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM s_products WHERE prd_end_dt < prd_start_dt")

DQ_SALES_DATE_ORDER_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price
FROM s_sales
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt OR sls_ship_dt > sls_due_dt
"""

DQ_INVALID_INT_DATES_SQL = """
SELECT column_name, nullif(value, 0) AS value
FROM (
    SELECT 'sls_order_dt' AS column_name, sls_order_dt AS value FROM crm_sales_details
    UNION ALL SELECT 'sls_ship_dt', sls_ship_dt FROM crm_sales_details
    UNION ALL SELECT 'sls_due_dt', sls_due_dt FROM crm_sales_details
) v
WHERE value <= 0 OR length(CAST(value AS VARCHAR)) <> 8 OR value > 20500101 OR value < 19000101
"""

DQ_BIRTHDATE_RANGE_SQL = """
SELECT DISTINCT bdate FROM erp_cust_az12 WHERE bdate < DATE '1926-01-01' OR bdate > DATE '2027-01-01'
"""

_BAD_MEASURES = ("sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 "
                 "OR sls_quantity <= 0 OR sls_price <= 0 "
                 "OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)")

DQ_MEASURE_CONSISTENCY_SQL = f"""
SELECT DISTINCT 'bronze' AS layer, sls_sales, sls_quantity, sls_price FROM crm_sales_details WHERE {_BAD_MEASURES}
UNION ALL
SELECT DISTINCT 'silver' AS layer, sls_sales, sls_quantity, sls_price FROM s_sales WHERE {_BAD_MEASURES}
"""

DQ_SALES_ORPHANS_SQL = """
SELECT 'product' AS check_name, s.sls_ord_num, s.sls_prd_key, s.sls_cust_id
FROM s_sales s
WHERE NOT EXISTS (SELECT 1 FROM s_products p
                  WHERE p.prd_key IS NOT NULL AND upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' ')))
  AND (s.sls_prd_key IS NOT NULL OR NOT EXISTS (SELECT 1 FROM s_products WHERE prd_key IS NOT NULL))
UNION ALL
SELECT 'customer' AS check_name, s.sls_ord_num, s.sls_prd_key, s.sls_cust_id
FROM s_sales s
WHERE NOT EXISTS (SELECT 1 FROM s_customers c WHERE c.cst_id = s.sls_cust_id)
  AND (s.sls_cust_id IS NOT NULL OR NOT EXISTS (SELECT 1 FROM s_customers WHERE cst_id IS NOT NULL))
"""

DQ_UNMATCHED_ERP_IDS_SQL = """
SELECT 'demographics' AS source, d.cid
FROM s_demographics d
WHERE d.cid IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM s_customers c WHERE c.cst_key IS NOT NULL AND upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' ')))
UNION ALL
SELECT 'locations' AS source, l.cid
FROM s_locations l
WHERE l.cid IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM s_customers c WHERE c.cst_key IS NOT NULL AND upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' ')))
"""

DQ_UNMATCHED_PRODUCT_CATEGORIES_SQL = """
SELECT p.prd_id, p.cat_id, p.prd_key
FROM s_products p
WHERE p.cat_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM s_categories c WHERE c.id IS NOT NULL AND upper(rtrim(c.id, ' ')) = upper(rtrim(p.cat_id, ' ')))
"""


_SILVER_CTE = {
    "crm_cust_info": "s_customers", "crm_prd_info": "s_products", "crm_sales_details": "s_sales",
    "erp_cust_az12": "s_demographics", "erp_loc_a101": "s_locations", "erp_px_cat_g1v2": "s_categories",
}


def _text_length_parts() -> str:
    parts = []
    for table in SOURCE_TABLES:
        for field in SILVER[table].fields:
            if field.dataType.simpleString() == "string":
                parts.append(f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, {field.name} AS value "
                             f"FROM {_SILVER_CTE[table]}")
    return "\nUNION ALL ".join(parts)


DQ_TEXT_LENGTH_SQL = f"""
SELECT table_name, column_name, value, CAST(length(value) AS INTEGER) AS length
FROM ({_text_length_parts()}) v
WHERE length(value) > 50
"""


def _null_profile_parts() -> str:
    tables = dict(BRONZE)
    tables["sales_feed_lines"] = FEED_LINES
    parts = []
    for table, schema in tables.items():
        for field in schema.fields:
            c = field.name
            blank = (f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '')"
                     if field.dataType.simpleString() == "string" else "0")
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
                         f"count(*) - count({c}) AS null_count, {blank} AS blank_count, "
                         f"count(DISTINCT {c}) AS distinct_count FROM {table}")
    return "\nUNION ALL ".join(parts)


DQ_NULL_PROFILE_SQL = _null_profile_parts()
