SELECT *,
    ${exact2: 100 * revenue_aud / sum(revenue_aud) OVER of_channel} AS share_of_channel_pct,
    ${exact2: 100 * sum(revenue_aud) OVER of_channel / sum(revenue_aud) OVER of_year} AS channel_share_pct
FROM (
    SELECT financial_year, channel, payment_method, count(*) AS transactions,
        sum(revenue_aud)::DECIMAL(22,2) AS revenue_aud, ${exact2: sum(revenue_aud) / count(*)} AS avg_basket_size
    FROM fact_sales JOIN dim_date USING (date_key)
    GROUP BY ALL
)
WINDOW of_year AS (PARTITION BY financial_year), of_channel AS (PARTITION BY financial_year, channel)
