"""Expected-result SQL (DuckDB dialect) for the review profiles, previews and look-ups."""

_CODED = {
    "crm_cust_info": ["cst_marital_status", "cst_gndr"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "erp_px_cat_g1v2": ["id", "cat", "subcat", "maintenance"],
}
_SILVER_CTE = {"crm_cust_info": "s_customers", "crm_prd_info": "s_products", "erp_cust_az12": "s_demographics",
               "erp_loc_a101": "s_locations", "erp_px_cat_g1v2": "s_categories"}


def _domain_parts() -> str:
    parts = []
    for layer in ("bronze", "silver"):
        for table, cols in _CODED.items():
            source = table if layer == "bronze" else _SILVER_CTE[table]
            for c in cols:
                parts.append(f"SELECT '{layer}' AS layer, '{table}' AS table_name, '{c}' AS column_name, "
                             f"CAST({c} AS VARCHAR) AS value, count(*) AS row_count FROM {source} GROUP BY {c}")
    return "\nUNION ALL ".join(parts)


PROFILE_VALUE_DOMAINS_SQL = _domain_parts()


PREVIEW_PRODUCT_VALIDITY_SQL = """
SELECT prd_id, prd_key, CAST(prd_start_dt AS DATE) AS start_date, CAST(prd_end_dt AS DATE) AS source_end_date,
       CAST(lead(prd_start_dt) OVER (PARTITION BY upper(rtrim(prd_key, ' '))
                                     ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST) AS DATE) - 1
           AS derived_end_date
FROM crm_prd_info
"""

FIND_CUSTOMERS_BY_KEY_SQL = "SELECT * FROM crm_cust_info WHERE cst_key ILIKE '%00001%'"
