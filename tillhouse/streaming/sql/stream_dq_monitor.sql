SELECT date_trunc('hour', load_datetime) AS hour_start, count(*) AS row_count,
    count(*) FILTER (NOT valid) AS invalid_rows, count(*) - count(full_date) AS unknown_dates,
    count(*) - count(product_key) AS unknown_products, count(*) FILTER (revenue_aud < 0) AS negative_revenue,
    count(*) FILTER (quantity < 1) AS bad_quantity, count(*) FILTER (discount_pct NOT BETWEEN 0 AND 100)
        AS bad_discount,
    count(*) FILTER (full_date + 7 < load_datetime::DATE) AS late_rows,
    if(invalid_rows + unknown_dates + unknown_products + negative_revenue + bad_quantity + bad_discount = 0, 'PASS',
        'FAIL')
        AS status
FROM ${typed_sales} s
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_product p ON upper(rtrim(p.product_id, ' ')) = upper(s.product_id)
GROUP BY hour_start
