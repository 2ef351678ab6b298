"""Expected-result SQL (DuckDB dialect) for the scalar function families."""

SCALAR_STRING_SQL = """
SELECT prd_id, prd_key, trim(prd_nm, ' ') AS name_trimmed, upper(trim(prd_line, ' ')) AS line_code,
       substr(prd_key, 1, 5) AS key_prefix, replace(substr(prd_key, 1, 5), '-', '_') AS category_id,
       substr(prd_key, 7) AS key_rest, length(rtrim(prd_nm, ' ')) AS name_length,
       length(rtrim(CAST(prd_cost AS VARCHAR), ' ')) AS cost_digits
FROM crm_prd_info
"""

SCALAR_CONDITIONAL_SQL = """
SELECT sls_ord_num, sls_prd_key,
       CASE WHEN sls_price IS NULL THEN 'missing' WHEN sls_price <= 0 THEN 'not positive' ELSE 'ok' END
           AS price_state,
       CASE sls_quantity WHEN 1 THEN 'single' WHEN 2 THEN 'pair' ELSE 'other' END AS quantity_kind,
       coalesce(sls_sales, 0) AS sales_or_zero, coalesce(sls_ship_dt, sls_due_dt) AS ship_or_due,
       nullif(sls_quantity, 0) AS quantity_or_null
FROM crm_sales_details
"""

SCALAR_MATH_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_sales, sls_quantity, sls_price, abs(CAST(sls_price AS BIGINT)) AS abs_price,
       CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT) AS extended,
       CAST(sls_sales AS BIGINT) // CAST(nullif(sls_quantity, 0) AS BIGINT) AS unit_amount
FROM crm_sales_details
"""

SCALAR_DATE_SQL = """
SELECT prd_id, prd_key, CAST(prd_start_dt AS DATE) AS start_date, CAST(prd_start_dt AS DATE) - 1 AS day_before_start,
       date_diff('second', prd_start_dt, prd_end_dt) AS seconds_to_end,
       CAST(prd_start_dt AS DATE) AS start_via_int
FROM crm_prd_info
"""
