SELECT *, ${exact2: 100 * transactions / sum(transactions) OVER (PARTITION BY year, month)} AS share_of_month_pct
FROM (
    SELECT year, month,
        CASE WHEN days > 31 THEN 'later' WHEN days > 7 THEN 'within_month' WHEN days > 1 THEN 'within_week'
            ELSE 'next_day' END AS delay,
        count(*) AS transactions, sum(revenue_aud)::DECIMAL(22,2) AS revenue_aud
    FROM (SELECT *, dw_insert_datetime::DATE - full_date AS days FROM fact_sales JOIN dim_date USING (date_key))
    GROUP BY ALL
)
