"""Column functions: cleansing rules and key normalisation, all Spark built-in expressions."""

from brickyard.functions.cleanse import (
    COUNTRY_ALIASES,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    UNKNOWN,
    decode_codes,
    fill_missing,
    fold_key,
    null_future_dates,
    parse_int_date,
    prefer_source,
    remove_separators,
    repair_amount,
    repair_unit_price,
    split_composite_key,
    standardize_values,
    strip_prefix,
    trim_spaces,
    trim_text,
    truncate_to_date,
)
