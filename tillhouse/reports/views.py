"""Spark SQL definitions of the seven report views over the `dw` layer.

Catalog views must be defined as SQL text. Each view returns the same rows as the report function it is named after.
"""

from tillhouse.functions.money import MONEY_TYPE, percent_sql, safe_divide_sql
from tillhouse.operators.ranking import BANDS_PER_LOG_UNIT
from tillhouse.reports.suppliers import (
    LEAD_TIME_THRESHOLDS,
    RISK_THRESHOLDS,
    LONGEST_LEAD_TIME_BAND,
    HIGHEST_RISK_CATEGORY,
)


def _sum_sql(column: str) -> str:
    return f"CAST(sum(CAST({column} AS {MONEY_TYPE})) AS {MONEY_TYPE})"


def _mean_sql(column: str) -> str:
    return safe_divide_sql(_sum_sql(column), "count(*)")


def _group_hash_sql(columns: str) -> str:
    """Return SQL that hashes the comma-separated `columns` into a single grouping key.

    `xxhash64` skips nulls, so a null indicator is hashed with each column.
    """
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns.split(', '))})"


_REVENUE = _sum_sql("revenue_aud")
_PROFIT = _sum_sql("gross_profit_aud")
_MARGIN = percent_sql(_PROFIT, _REVENUE)
_SUPPLIER_JOIN_CONDITION = "upper(rtrim(p.supplier_id)) = upper(rtrim(s.supplier_id))"

# Pre-aggregating by product and month barely reduces the row count, so join sales directly to dim_product, before
# other dimension columns widen the rows. If the join shuffles, AQE splits the partitions skewed by best sellers.
_SALES_WITH_DIMENSIONS = "dw.fact_sales JOIN dw.dim_product USING (product_key) JOIN dw.dim_date USING (date_key)"

_PERIOD_COLUMNS = "year, month, month_name, financial_year, quarter, season"
_STORE_COLUMNS = "state, city, store_type"
_PRODUCT_COLUMNS = "category, subcategory, brand"

# Group by three hash keys instead of the twelve dimension columns, then join the columns back after aggregating.
SALES_MONTHLY = f"""
WITH cells AS (
    SELECT period, place, line, channel, payment_method, count(*) AS transaction_count, sum(quantity) AS units_sold,
        {_REVENUE} AS total_revenue_aud, {_sum_sql("cost_aud")} AS total_cost_aud, {_PROFIT} AS total_gross_profit_aud,
        {_sum_sql("gst_aud")} AS total_gst_aud, {_mean_sql("discount_pct")} AS avg_discount_pct,
        {_mean_sql("net_unit_price")} AS avg_selling_price, {_MARGIN} AS gross_margin_pct
    FROM dw.fact_sales
    JOIN (SELECT product_key, {_group_hash_sql(_PRODUCT_COLUMNS)} AS line FROM dw.dim_product) USING (product_key)
    JOIN (SELECT date_key, {_group_hash_sql(_PERIOD_COLUMNS)} AS period FROM dw.dim_date) USING (date_key)
    JOIN (SELECT store_key, {_group_hash_sql(_STORE_COLUMNS)} AS place FROM dw.dim_store) USING (store_key)
    GROUP BY ALL
)
SELECT {_PERIOD_COLUMNS}, {_STORE_COLUMNS}, {_PRODUCT_COLUMNS}, cells.* EXCEPT (period, place, line)
FROM cells
JOIN (SELECT DISTINCT {_PERIOD_COLUMNS} FROM dw.dim_date) ON period = {_group_hash_sql(_PERIOD_COLUMNS)}
JOIN (SELECT DISTINCT {_STORE_COLUMNS} FROM dw.dim_store) ON place = {_group_hash_sql(_STORE_COLUMNS)}
JOIN (SELECT DISTINCT {_PRODUCT_COLUMNS} FROM dw.dim_product) ON line = {_group_hash_sql(_PRODUCT_COLUMNS)}
"""

SALES_YOY = f"""
WITH monthly AS (
    SELECT year, month, month_name, category, state, count(*) AS sales, {_REVENUE} AS revenue, {_PROFIT} AS profit
    FROM {_SALES_WITH_DIMENSIONS} JOIN dw.dim_store USING (store_key)
    GROUP BY ALL
), compared AS (
    SELECT *, CAST(sum(revenue) OVER last_year AS {MONEY_TYPE}) AS prior
    FROM monthly
    WINDOW last_year AS (
        PARTITION BY month, category, state ORDER BY int(year) RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
    )
)
SELECT year, month, month_name, category, state, revenue AS current_revenue, prior AS prior_year_revenue,
    CAST(revenue - prior AS {MONEY_TYPE}) AS revenue_variance,
    {percent_sql("revenue - prior", "prior")} AS revenue_growth_pct, profit AS current_gp,
    sales AS current_transactions
FROM compared
"""

# Rank revenues within bands of similar values, so only the per-band counts are shuffled to a single partition.
PRODUCT_PERFORMANCE = f"""
WITH sold AS (
    SELECT product_key, count(*) AS sales, sum(quantity) AS total_units_sold, {_REVENUE} AS revenue,
        {_PROFIT} AS total_gross_profit_aud, {_MARGIN} AS actual_margin_pct,
        {_mean_sql("discount_pct")} AS avg_discount_pct, min(net_unit_price) AS min_selling_price,
        max(net_unit_price) AS max_selling_price
    FROM dw.fact_sales
    GROUP BY product_key
), levels AS (
    SELECT DISTINCT revenue, int(signum(revenue) * log1p(abs(revenue)) * {BANDS_PER_LOG_UNIT}) AS band
    FROM sold JOIN dw.dim_product USING (product_key)
), bands AS (
    SELECT band, sum(count(*)) OVER (ORDER BY band DESC) - count(*) AS above FROM levels GROUP BY band
), ranks AS (
    SELECT revenue, above + row_number() OVER (PARTITION BY band ORDER BY revenue DESC) AS place
    FROM levels JOIN bands USING (band)
)
SELECT product_id, product_name, p.category, subcategory, brand, unit_cost_aud, unit_price_aud,
    margin_pct AS catalogue_margin_pct, country_of_origin, supplier_name, country AS supplier_country, lead_time_days,
    reliability_score, zeroifnull(sales) AS total_transactions, total_units_sold, revenue AS total_revenue_aud,
    total_gross_profit_aud, actual_margin_pct, avg_discount_pct, min_selling_price, max_selling_price,
    coalesce(place, (SELECT count(*) + 1 FROM levels)) AS revenue_rank
FROM dw.dim_product p
LEFT JOIN dw.dim_supplier s ON {_SUPPLIER_JOIN_CONDITION}
LEFT JOIN (sold JOIN ranks USING (revenue)) USING (product_key)
"""

STORE_PERFORMANCE = f"""
WITH sold AS (
    SELECT store_key, financial_year, count(*) AS sales, sum(quantity) AS total_units_sold,
        {_REVENUE} AS total_revenue_aud, {_PROFIT} AS total_gross_profit_aud,
        {_mean_sql("revenue_aud")} AS avg_transaction_value, {_MARGIN} AS gross_margin_pct
    FROM dw.fact_sales LEFT JOIN dw.dim_date USING (date_key)
    GROUP BY ALL
)
SELECT store_id, store_name, city, state, store_type, floor_area_sqm, open_date, financial_year,
    zeroifnull(sales) AS total_transactions, total_units_sold, total_revenue_aud, total_gross_profit_aud,
    {safe_divide_sql("total_revenue_aud", "floor_area_sqm")} AS revenue_per_sqm, avg_transaction_value, gross_margin_pct
FROM dw.dim_store LEFT JOIN sold USING (store_key)
"""

SEASONALITY = f"""
WITH cells AS (
    SELECT year, month, month_name, season, is_public_holiday, is_weekend, is_eofy_month, category, channel,
        count(*) AS transactions, {_REVENUE} AS revenue_aud, {_mean_sql("revenue_aud")} AS avg_basket_size,
        sum(quantity) AS units_sold
    FROM {_SALES_WITH_DIMENSIONS}
    GROUP BY ALL
)
SELECT *, {safe_divide_sql("sum(revenue_aud) OVER last_three", "count(*) OVER last_three")} AS rolling_3m_avg_revenue
FROM cells
WINDOW last_three AS (
    PARTITION BY category, channel
    ORDER BY year, month, is_public_holiday, is_weekend, is_eofy_month, month_name, season
    ROWS 2 PRECEDING
)
"""

_RISK_CASES = " ".join(
    f"WHEN reliability_score >= {min_score} THEN '{name}'"
    for name, min_score in RISK_THRESHOLDS.items()
)
_LEAD_TIME_CASES = " ".join(
    f"WHEN lead_time_days <= {max_days} THEN '{name}'"
    for name, max_days in LEAD_TIME_THRESHOLDS.items()
)

SUPPLIER_ANALYSIS = f"""
WITH sold AS (
    SELECT product_key, sum(quantity) AS quantity, {_sum_sql("cost_aud")} AS cost_aud, {_REVENUE} AS revenue_aud,
        {_PROFIT} AS gross_profit_aud
    FROM dw.fact_sales
    GROUP BY product_key
), supplied AS (
    SELECT supplier_key, count(*) AS products, sum(quantity) AS total_units_ordered,
        {_sum_sql("cost_aud")} AS total_cost_aud, {_MARGIN} AS avg_margin_pct
    FROM dw.dim_product p JOIN dw.dim_supplier s ON {_SUPPLIER_JOIN_CONDITION} LEFT JOIN sold USING (product_key)
    GROUP BY supplier_key
)
SELECT supplier_id, supplier_name, country, category, lead_time_days, reliability_score, payment_terms_days,
    is_preferred, zeroifnull(products) AS product_count, total_units_ordered, total_cost_aud, avg_margin_pct,
    CASE {_RISK_CASES} ELSE '{HIGHEST_RISK_CATEGORY}' END AS risk_category, CASE {_LEAD_TIME_CASES} ELSE '{LONGEST_LEAD_TIME_BAND}' END AS lead_time_band
FROM dw.dim_supplier LEFT JOIN supplied USING (supplier_key)
"""

DQ_LATEST_RESULTS = f"""
SELECT check_name, table_name, check_type, status, records_checked, records_failed,
    try_cast(if(records_checked > 0, {percent_sql("records_failed", "records_checked")}, 0) AS decimal(5,2))
        AS failure_pct,
    details, run_datetime
FROM dw.dq_log
WHERE run_datetime = (SELECT max(run_datetime) FROM dw.dq_log)
"""
