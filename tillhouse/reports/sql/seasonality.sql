SELECT *, ${exact2: sum(revenue_aud) OVER latest / count(*) OVER latest} AS rolling_3m_avg_revenue
FROM (
    SELECT year, month, month_name, season, is_public_holiday, is_weekend, is_eofy_month, category, channel,
        count(*) AS transactions, sum(revenue_aud)::DECIMAL(22,2) AS revenue_aud,
        ${exact2: sum(revenue_aud) / count(*)} AS avg_basket_size, sum(quantity)::BIGINT AS units_sold
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
    GROUP BY ALL
)
WINDOW latest AS (
    PARTITION BY category, channel
    ORDER BY year, month, is_public_holiday, is_weekend, is_eofy_month, month_name, season ROWS 2 PRECEDING
)
