SELECT year, month, store_id, category, count(*) AS transactions, sum(revenue_aud)::DECIMAL(22,2) AS revenue_aud,
    count(*) FILTER (is_new) AS added_transactions,
    (sum(revenue_aud) FILTER (NOT is_new))::DECIMAL(22,2) AS previous_revenue_aud,
    bool_or(is_new) AND NOT bool_and(is_new) AS restated
FROM (
    SELECT date_key, product_key, store_key, revenue_aud, false AS is_new FROM fact_sales
    UNION ALL
    SELECT date_key, product_key, store_key, revenue_aud, true FROM ${sale_outcomes} WHERE outcome = 'inserted'
)
JOIN dim_date USING (date_key) JOIN dim_product USING (product_key) JOIN dim_store USING (store_key)
GROUP BY ALL
