SELECT financial_year, state, store_type, count(*) FILTER (area > 0) AS store_count,
    sum(area)::BIGINT AS floor_area_sqm,
    sum(if(area > 0, revenue, 0))::DECIMAL(22,2) AS revenue_aud,
    sum(if(area > 0, 0, revenue))::DECIMAL(22,2) AS unmeasured_revenue_aud,
    ${exact2: revenue_aud / floor_area_sqm} AS revenue_per_sqm
FROM (
    SELECT financial_year, state, store_type, store_key, greatest(floor_area_sqm, 0) AS area,
        sum(revenue_aud) AS revenue
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_store USING (store_key)
    GROUP BY ALL
)
GROUP BY financial_year, state, store_type
