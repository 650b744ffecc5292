WITH clean AS ${dq_run_suite},
originals AS (SELECT *, row_number() OVER (ORDER BY sale_key) AS nth FROM fact_sales),
drilled AS (
    WITH fact_sales AS (
        FROM originals
        UNION ALL SELECT * REPLACE ('BAD' || nth AS sale_id, -revenue_aud AS revenue_aud) FROM originals WHERE nth <= 50
        UNION ALL SELECT * REPLACE ('ZQT' || nth AS sale_id, 0 AS quantity) FROM originals WHERE nth <= 30
        UNION ALL SELECT * REPLACE ('DSC' || nth AS sale_id, 150 AS discount_pct) FROM originals WHERE nth <= 20
    )
    FROM ${dq_run_suite}
)
SELECT check_name, d.status, d.records_checked, d.records_failed, clean.records_failed AS failed_before,
    try_cast(if(d.records_checked > 0, ${exact2: 100 * d.records_failed / d.records_checked}, 0) AS DECIMAL(5,2))
        AS failure_pct
FROM drilled d JOIN clean USING (check_name)
ORDER BY d.status DESC, check_name
