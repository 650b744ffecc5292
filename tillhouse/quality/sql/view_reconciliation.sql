WITH views(view_name, by_date, by_product, by_store) AS (
    VALUES ('vw_sales_monthly', true, true, true), ('vw_sales_yoy', true, true, true),
        ('vw_product_performance', false, true, false), ('vw_store_performance', false, false, true),
        ('vw_seasonality', true, true, false)
), fates AS (
    SELECT view_name, coalesce(revenue_aud, 0) AS revenue,
        CASE WHEN by_date AND date_key NOT IN (SELECT date_key FROM dim_date) THEN 'date'
            WHEN by_product AND product_key NOT IN (SELECT product_key FROM dim_product) THEN 'product'
            WHEN by_store AND store_key NOT IN (SELECT store_key FROM dim_store) THEN 'store' END AS lacks
    FROM views LEFT JOIN fact_sales ON true
)
SELECT view_name, sum(revenue)::DECIMAL(22,2) AS stored_aud,
    sum(if(lacks IS NULL, revenue, 0))::DECIMAL(22,2) AS reported_aud,
    sum(if(lacks = 'product', revenue, 0))::DECIMAL(22,2) AS not_in_dim_product_aud,
    sum(if(lacks = 'store', revenue, 0))::DECIMAL(22,2) AS not_in_dim_store_aud,
    sum(if(lacks = 'date', revenue, 0))::DECIMAL(22,2) AS not_in_dim_date_aud
FROM fates
GROUP BY view_name
