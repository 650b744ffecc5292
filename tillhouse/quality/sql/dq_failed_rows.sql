SELECT * FROM (
    SELECT sale_key,
        unnest([
            if(date_key NOT IN (SELECT date_key FROM dim_date), 3, 0),
            if(product_key NOT IN (SELECT product_key FROM dim_product), 4, 0),
            if(revenue_aud < 0, 5, 0), if(quantity < 1, 6, 0), if(discount_pct BETWEEN 0 AND 100, 0, 7)
        ]) AS check_no,
        sale_id, date_key, product_key, quantity, discount_pct, revenue_aud
    FROM fact_sales
)
WHERE check_no > 0
