WITH daily AS (
    SELECT store_id, full_date, count(*) AS sold, sum(revenue_aud) AS revenue
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_store USING (store_key)
    GROUP BY ALL
), stores AS (
    SELECT store_id, sum(sold) AS sale_count, sum(revenue) AS all_revenue, count(*) AS selling_days,
        min(full_date) AS opened, max(full_date) AS closed
    FROM daily
    GROUP BY store_id
), days AS (
    SELECT full_date, row_number() OVER (ORDER BY full_date) AS nth,
        (SELECT coalesce(sum(sold), 0) FROM daily WHERE daily.full_date = d.full_date) AS chain_sales,
        (SELECT count(*) FROM stores WHERE d.full_date BETWEEN opened AND closed) AS open_stores
    FROM (SELECT DISTINCT full_date FROM dim_date) d
), open_days AS (
    SELECT *, sum(chain_sales + 1) OVER (PARTITION BY store_id) - sale_count AS all_weight
    FROM stores JOIN days ON full_date BETWEEN opened AND closed
), idle_days AS (
    SELECT *, nth - row_number() OVER (PARTITION BY store_id ORDER BY nth) AS stretch
    FROM open_days ANTI JOIN daily USING (store_id, full_date)
), stretches AS (
    SELECT store_id, stretch, sale_count, all_revenue, all_weight, min(full_date) AS first_date,
        max(full_date) AS last_date, count(*) AS day_count, sum(chain_sales + 1) AS weight,
        max(selling_days * open_stores) AS tries
    FROM idle_days
    GROUP BY ALL
)
SELECT store_id, first_date, last_date, day_count,
    ${exact2: sale_count * weight / all_weight} AS expected_sales,
    ${exact2: all_revenue * weight::BIGINT / all_weight} AS expected_revenue_aud,
    (1 - exp(-tries * exp(-sale_count::DOUBLE * weight / all_weight)))::DECIMAL(7,6) AS chance
FROM stretches
WHERE chance <= 0.05
