SELECT store_id, store_name, city, state, store_type, floor_area_sqm, open_date, financial_year,
    coalesce(sales, 0) AS total_transactions, units::BIGINT AS total_units_sold,
    revenue::DECIMAL(22,2) AS total_revenue_aud, profit::DECIMAL(22,2) AS total_gross_profit_aud,
    ${exact2: revenue / floor_area_sqm} AS revenue_per_sqm, ${exact2: revenue / sales} AS avg_transaction_value,
    ${exact2: 100 * profit / revenue} AS gross_margin_pct
FROM dim_store
LEFT JOIN (
    SELECT store_key, financial_year, count(*) AS sales, sum(quantity) AS units, sum(revenue_aud) AS revenue,
        sum(gross_profit_aud) AS profit
    FROM fact_sales LEFT JOIN dim_date USING (date_key)
    GROUP BY ALL
) USING (store_key)
