WITH days AS (
    SELECT product_id, full_date, first(price ORDER BY sales DESC, price DESC) AS price, sum(sales) AS sales
    FROM (
        SELECT product_id, full_date, f.unit_price_aud AS price, count(*) AS sales
        FROM fact_sales f JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT product_id, min(full_date) AS first_date, max(full_date) AS last_date, price AS unit_price_aud,
    lag(price) OVER (PARTITION BY product_id ORDER BY first_date) AS previous_price_aud,
    sum(sales)::BIGINT AS transactions, last_date = max(last_date) OVER (PARTITION BY product_id) AS is_current
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY product_id ORDER BY full_date)
            - row_number() OVER (PARTITION BY product_id, price ORDER BY full_date) AS other_days
    FROM days
)
GROUP BY product_id, price, other_days
