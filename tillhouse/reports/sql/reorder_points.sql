WITH days AS (
    SELECT product_key, sum(quantity) AS units
    FROM fact_sales JOIN dim_date USING (date_key)
    WHERE quantity > 0
    GROUP BY product_key, full_date
    QUALIFY max(full_date) OVER () - full_date < 90
)
SELECT product_id, supplier_name, lead_time_days, ${exact2: list_sum(series) / 90} AS units_per_day,
    if(lead_time_days >= 0, ceil(1.645 * sqrt(list_var_pop(series) * lead_time_days)), NULL)::BIGINT AS safety_stock,
    ((list_sum(series) * lead_time_days + 89) // 90 + safety_stock)::BIGINT AS reorder_point
FROM (SELECT product_key, list_resize(list(units), 90, 0) AS series FROM days GROUP BY product_key)
JOIN dim_product p USING (product_key)
LEFT JOIN dim_supplier s ON upper(rtrim(s.supplier_id, ' ')) = upper(rtrim(p.supplier_id, ' '))
WHERE is_active
