WITH yearly AS (
    SELECT year, category, product_key, sum(quantity) AS units, sum(revenue_aud) AS revenue
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
    GROUP BY ALL
),
pairs AS (
    SELECT year, category, c.revenue, p.revenue AS prior, coalesce(c.revenue, 0) - coalesce(p.revenue, 0) AS change,
        if(c.units > 0 AND p.units > 0, ${exact2: (c.units - p.units)::BIGINT * p.revenue / p.units}, NULL) AS volume
    FROM yearly c FULL JOIN (SELECT * REPLACE (year::INT + 1 AS year) FROM yearly) p USING (year, category, product_key)
)
SELECT try_cast(year AS SMALLINT) AS year, category, sum(prior)::DECIMAL(22,2) AS prior_year_revenue,
    coalesce(sum(change - volume), 0)::DECIMAL(22,2) AS price_effect_aud,
    coalesce(sum(volume), 0)::DECIMAL(22,2) AS volume_effect_aud,
    sum(if(volume IS NULL, change, 0))::DECIMAL(22,2) AS range_effect_aud, sum(revenue)::DECIMAL(22,2) AS revenue_aud
FROM pairs
GROUP BY ALL
HAVING count(prior) > 0 AND count(revenue) > 0
