SELECT table_name, outcome, count(*) AS row_count
FROM (
    SELECT table_name,
        CASE
            WHEN id IS NULL THEN 'missing_id'
            WHEN is_stored AND table_name = 'dim_date' THEN 'already_loaded'
            WHEN NOT valid THEN 'invalid_value'
            WHEN row_number() OVER (PARTITION BY table_name, id, valid) > 1 THEN 'duplicate'
            ELSE if(is_stored, 'updated', 'inserted')
        END AS outcome
    FROM ${staged_ids}
    WHERE table_name <> 'fact_sales'
    UNION ALL
    SELECT 'fact_sales', outcome FROM ${sale_outcomes}
)
GROUP BY ALL
