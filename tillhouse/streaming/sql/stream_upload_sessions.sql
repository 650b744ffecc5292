WITH stamps AS (
    SELECT upper(rtrim(store_id, ' ')) AS store, load_datetime AS stamp, count(*) AS n,
        stamp > lag(stamp) OVER (PARTITION BY store ORDER BY stamp) + INTERVAL 30 MINUTE AS after_gap
    FROM stg_sales
    WHERE store <> ''
    GROUP BY store, stamp
)
SELECT store AS store_id, min(stamp) AS started_at, max(stamp) AS ended_at, sum(n)::BIGINT AS row_count,
    (epoch_us(started_at) - epoch_us(lag(ended_at) OVER (PARTITION BY store ORDER BY gaps))) // 1000000
        AS silence_seconds
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY store ORDER BY stamp) AS gaps FROM stamps)
GROUP BY store, gaps
