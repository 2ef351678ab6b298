"""Expected-result SQL (DuckDB dialect) for the sales analytics queries.

The cleansed tables are registered beside the raw ones, under the names ``s_sales``, ``s_products`` and so on.
"""

_ORDER = "upper(trim(sls_ord_num, ' '))"
_REVENUE = "CAST(coalesce(sum(sls_sales), 0) AS BIGINT)"

MONTHLY_SALES_SUMMARY_SQL = f"""
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month,
       count(DISTINCT {_ORDER}) AS order_count, count(*) AS line_count,
       CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS units, {_REVENUE} AS revenue,
       count(DISTINCT sls_cust_id) AS customer_count
FROM s_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
"""


TOP_PRODUCTS_BY_YEAR_SQL = f"""
WITH per AS (
    SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, upper(trim(sls_prd_key, ' ')) AS product_number,
           {_REVENUE} AS revenue, CAST(sum(sls_quantity) AS BIGINT) AS units
    FROM s_sales WHERE sls_order_dt IS NOT NULL AND sls_prd_key IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY order_year ORDER BY revenue DESC) AS INTEGER) AS rank FROM per
) r WHERE rank <= 10
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH per AS (
    SELECT sls_cust_id AS customer_id, {_REVENUE} AS revenue, count(DISTINCT {_ORDER}) AS order_count
    FROM s_sales WHERE sls_cust_id IS NOT NULL GROUP BY 1
)
SELECT * FROM (SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank FROM per) r WHERE rank <= 100
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT sls_cust_id AS customer_id, min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date,
       count(DISTINCT {_ORDER}) AS order_count, count(*) AS line_count,
       CAST(sum(sls_quantity) AS BIGINT) AS units, {_REVENUE} AS revenue,
       CAST({_REVENUE} AS DOUBLE) / nullif(count(DISTINCT {_ORDER}), 0) AS avg_order_value
FROM s_sales WHERE sls_cust_id IS NOT NULL GROUP BY 1
"""

RFM_SCORES_SQL = f"""
WITH per AS (
    SELECT sls_cust_id AS customer_id, max(sls_order_dt) AS last_dt, count(DISTINCT {_ORDER}) AS frequency,
           {_REVENUE} AS monetary
    FROM s_sales WHERE sls_cust_id IS NOT NULL GROUP BY 1 HAVING max(sls_order_dt) IS NOT NULL
), c AS (
    SELECT customer_id, CAST(DATE '2027-01-01' - last_dt AS INTEGER) AS recency_days, frequency, monetary FROM per
), n AS (SELECT count(*) AS n FROM c)
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + floor(5.0 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5.0 * (rank() OVER (ORDER BY frequency ASC) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5.0 * (rank() OVER (ORDER BY monetary ASC) - 1) / n) AS INTEGER) AS m_score
FROM c, n
"""

_DATED = """
WITH lines AS (SELECT sls_cust_id AS c, sls_order_dt AS d FROM s_sales
            WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL)
, first AS (SELECT c, CAST(date_trunc('month', min(d)) AS DATE) AS cohort_month FROM lines GROUP BY c)
, act AS (SELECT DISTINCT c, CAST(date_trunc('month', d) AS DATE) AS m FROM lines)
"""

COHORT_RETENTION_SQL = _DATED + """
, sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM first GROUP BY 1)
SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, a.m) AS INTEGER) AS month_offset,
       s.cohort_size, count(*) AS active_customers
FROM act a JOIN first f ON a.c = f.c JOIN sizes s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2, 3
"""

NEW_VS_RETURNING_CUSTOMERS_SQL = _DATED + """
SELECT a.m AS month, count(*) FILTER (WHERE f.cohort_month = a.m) AS new_customers,
       count(*) FILTER (WHERE f.cohort_month < a.m) AS returning_customers
FROM act a JOIN first f ON a.c = f.c GROUP BY 1
"""

BASKET_PRODUCT_PAIRS_SQL = f"""
WITH b AS (SELECT DISTINCT {_ORDER} AS o, upper(trim(sls_prd_key, ' ')) AS p FROM s_sales
        WHERE sls_prd_key IS NOT NULL AND sls_ord_num IS NOT NULL)
, n AS (SELECT count(DISTINCT o) AS n FROM b)
, ip AS (SELECT p, count(*) AS k FROM b GROUP BY p)
, pairs AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS order_count
            FROM b x JOIN b y ON x.o = y.o AND x.p < y.p GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT product_a, product_b, order_count, order_count / n.n AS support,
       order_count / ia.k AS confidence_a_b, order_count / ib.k AS confidence_b_a
FROM pairs JOIN ip ia ON ia.p = product_a JOIN ip ib ON ib.p = product_b, n
"""

FULFILMENT_LEAD_TIMES_SQL = """
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(*) AS lines,
       count(sls_ship_dt) AS shipped_lines, avg(sls_ship_dt - sls_order_dt) AS avg_ship_days,
       CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines,
       count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS ship_before_order_lines
FROM s_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
"""


PRODUCT_COST_CHANGES_SQL = """
SELECT prd_key, prd_id, prd_start_dt, prd_cost AS cost, lag(prd_cost) OVER w AS previous_cost,
       prd_cost - lag(prd_cost) OVER w AS cost_change
FROM s_products
WINDOW w AS (PARTITION BY upper(rtrim(prd_key, ' ')) ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST)
"""

CUSTOMER_ORDER_GAPS_SQL = f"""
WITH o AS (SELECT sls_cust_id AS customer_id, {_ORDER} AS order_number, min(sls_order_dt) AS order_date
        FROM s_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, order_number, order_date, CAST(row_number() OVER w AS INTEGER) AS order_seq,
       CAST(order_date - lag(order_date) OVER w AS INTEGER) AS days_since_previous
FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_date ASC, order_number ASC NULLS FIRST)
"""

RUNNING_CUSTOMER_REVENUE_SQL = f"""
WITH d AS (SELECT sls_cust_id AS customer_id, sls_order_dt AS order_date, {_REVENUE} AS day_revenue
        FROM s_sales WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL GROUP BY 1, 2)
SELECT customer_id, order_date, day_revenue,
       CAST(sum(day_revenue) OVER (PARTITION BY customer_id ORDER BY order_date ROWS UNBOUNDED PRECEDING) AS BIGINT)
           AS cumulative_revenue
FROM d
"""

FACT_SALES_POINT_IN_TIME_SQL = """
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_cust_id AS customer_id,
       s.sls_order_dt AS order_date, s.sls_quantity AS quantity, s.sls_sales AS sales_amount,
       p.prd_id AS product_id, p.prd_cost AS unit_cost,
       CAST(s.sls_sales AS BIGINT) - CAST(s.sls_quantity AS BIGINT) * CAST(p.prd_cost AS BIGINT) AS margin
FROM s_sales s
LEFT JOIN s_products p
  ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' '))
 AND p.prd_start_dt <= s.sls_order_dt AND (p.prd_end_dt IS NULL OR p.prd_end_dt >= s.sls_order_dt)
"""
