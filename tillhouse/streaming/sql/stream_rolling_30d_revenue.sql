SELECT state, end_date, count(*) AS entries, sum(revenue_aud)::DECIMAL(22,2) AS rolling_30d_revenue
FROM (SELECT DISTINCT id, upper(store_id) AS store, date_key, revenue_aud FROM ${typed_sales} WHERE valid)
JOIN dim_date USING (date_key)
JOIN dim_store ON store = upper(rtrim(store_id, ' '))
JOIN (SELECT DISTINCT full_date AS end_date FROM dim_date) ON full_date BETWEEN end_date - 29 AND end_date
GROUP BY ALL
