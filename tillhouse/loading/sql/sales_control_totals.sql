SELECT *, ${exact2: 100 * row_count / sum(row_count) OVER (PARTITION BY arrival_date)}::DECIMAL(5,2) AS share_of_day_pct
FROM (
    SELECT load_datetime::DATE AS arrival_date, outcome, count(*) AS row_count,
        coalesce(sum(revenue_aud), 0)::DECIMAL(22,2) AS revenue_aud, count(*) - count(revenue_aud) AS unpriced_rows
    FROM ${sale_outcomes}
    GROUP BY ALL
)
