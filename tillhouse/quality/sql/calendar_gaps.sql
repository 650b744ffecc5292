WITH days AS (
    SELECT d::DATE AS d, (SELECT count(*) FROM dim_date WHERE full_date = d) AS n
    FROM (SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY)) AS d FROM dim_date)
),
stretches AS (
    SELECT min(d) AS first_date, max(d) AS last_date, problem, count(*) AS day_count
    FROM (
        SELECT d, if(n = 0, 'missing', 'repeated') AS problem,
            d - (row_number() OVER (PARTITION BY n = 0 ORDER BY d))::INT AS anchor
        FROM days WHERE n <> 1
    )
    GROUP BY problem, anchor
)
SELECT s.*, count(sale_key) AS sale_count, coalesce(sum(revenue_aud), 0)::DECIMAL(22,2) AS revenue_aud
FROM stretches s
LEFT JOIN fact_sales
    ON date_key BETWEEN strftime(first_date, '%Y%m%d')::BIGINT AND strftime(last_date, '%Y%m%d')::BIGINT
GROUP BY ALL
