"""Expected-result SQL (DuckDB dialect) for the delivery-feed jobs, batch and streaming final states."""

_NUMERIC = {3: "BIGINT", 4: "INTEGER", 5: "INTEGER", 6: "INTEGER", 7: "INTEGER", 8: "INTEGER", 9: "INTEGER"}
_NAMES = ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales",
          "sls_quantity", "sls_price"]


def _field_ok(i: int, t: str) -> str:
    f = f"parts[{i}]"
    return (f"({f} = '' OR (regexp_full_match(trim({f}, ' '), '[+-]?[0-9]+') "
            f"AND try_cast(trim({f}, ' ') AS {t}) IS NOT NULL))")


def _field_value(i: int) -> str:
    f = f"parts[{i}]"
    if i in _NUMERIC:
        return f"CASE WHEN {f} = '' THEN NULL ELSE CAST(trim({f}, ' ') AS {_NUMERIC[i]}) END AS {_NAMES[i - 1]}"
    return f"nullif({f}, '') AS {_NAMES[i - 1]}"


FEED_CLASSIFIED_CTE = f"""
feed_text AS (
    SELECT file_name, line_no, arrived_at, line,
           CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS text
    FROM sales_feed_lines
),
feed_split AS (SELECT *, string_split(text, ',') AS parts FROM feed_text),
feed_classified AS (
    SELECT *,
           CASE WHEN line_no = 1 THEN 'header'
                WHEN text = '' THEN 'blank'
                WHEN len(parts) <> 9 THEN 'field_count'
                WHEN NOT ({' AND '.join(_field_ok(i, t) for i, t in _NUMERIC.items())}) THEN 'bad_number'
                ELSE 'loaded' END AS status
    FROM feed_split
),
feed_loaded AS (
    SELECT file_name, line_no, arrived_at, {', '.join(_field_value(i) for i in range(1, 10))}
    FROM feed_classified WHERE status = 'loaded'
)
"""


def _int_date(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} = 0 OR length(CAST({c} AS VARCHAR)) <> 8 THEN NULL "
            f"ELSE CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


BRONZE_SALES_FROM_FEED_SQL = f"WITH {FEED_CLASSIFIED_CTE} SELECT * EXCLUDE (arrived_at) FROM feed_loaded"

REJECT_SALES_FEED_LINES_SQL = f"""
WITH {FEED_CLASSIFIED_CTE}
SELECT file_name, line_no, line, status AS reason FROM feed_classified WHERE status NOT IN ('header', 'loaded')
"""

DQ_FEED_FILE_SUMMARY_SQL = f"""
WITH {FEED_CLASSIFIED_CTE},
dates AS (SELECT file_name, line_no, {_int_date('sls_order_dt')} AS order_date FROM feed_loaded)
SELECT c.file_name, max(c.arrived_at) AS arrived_at, count(*) AS total_lines,
       count(*) FILTER (WHERE c.status = 'loaded') AS loaded_lines,
       count(*) FILTER (WHERE c.status NOT IN ('header', 'loaded')) AS rejected_lines,
       min(d.order_date) AS min_order_date, max(d.order_date) AS max_order_date
FROM feed_classified c LEFT JOIN dates d ON c.file_name = d.file_name AND c.line_no = d.line_no
GROUP BY c.file_name
"""

DQ_FEED_LATE_LINES_SQL = f"""
WITH {FEED_CLASSIFIED_CTE},
dated AS (SELECT file_name, line_no, {_int_date('sls_order_dt')} AS order_date,
                 CAST(arrived_at AS DATE) AS arrival_date FROM feed_loaded)
SELECT file_name, line_no, order_date, arrival_date, CAST(arrival_date - order_date AS INTEGER) AS days_late
FROM dated WHERE order_date IS NOT NULL AND arrival_date - order_date > 7
"""

STREAM_FEED_TO_SILVER_SALES_SQL = "SELECT * EXCLUDE (arrived_at) FROM s_feed"

STREAM_DAILY_SALES_TOTALS_SQL = """
SELECT sls_order_dt AS order_date, count(*) AS line_count, CAST(coalesce(sum(sls_quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue
FROM s_feed
WHERE sls_order_dt IS NOT NULL AND CAST(arrived_at AS DATE) - sls_order_dt <= 7
GROUP BY 1
"""

STREAM_FEED_DEDUP_SQL = """
WITH t AS (
    SELECT file_name, line_no, arrived_at,
           CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS text
    FROM sales_feed_lines WHERE line_no <> 1
)
SELECT file_name, line_no, text AS line FROM (
    SELECT *, row_number() OVER (PARTITION BY text ORDER BY arrived_at, file_name, line_no) AS rn
    FROM t WHERE text <> ''
) r WHERE rn = 1
"""

UPSERT_SALES_FROM_FEED_SQL = """
WITH keyed AS (
    SELECT *, upper(trim(sls_ord_num, ' "')) AS order_key, upper(trim(sls_prd_key, ' "')) AS product_key
    FROM s_feed
)
SELECT order_key, product_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity,
       sls_price, file_name, line_no
FROM (
    SELECT *, row_number() OVER (PARTITION BY order_key, product_key
                                 ORDER BY arrived_at DESC, file_name DESC, line_no DESC) AS rn
    FROM keyed WHERE order_key IS NOT NULL AND order_key <> '' AND product_key IS NOT NULL AND product_key <> ''
) r WHERE rn = 1
"""
