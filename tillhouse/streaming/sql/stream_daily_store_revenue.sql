SELECT store_id, date_key, count(*) AS entries, sum(quantity)::BIGINT AS units_sold,
    sum(revenue_aud)::DECIMAL(22,2) AS revenue_aud
FROM (
    SELECT DISTINCT id, upper(store_id) AS store_id, date_key, quantity, revenue_aud
    FROM ${typed_sales}
    WHERE valid AND store_id IS NOT NULL
)
GROUP BY ALL
