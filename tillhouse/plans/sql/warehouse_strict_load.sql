WITH candidates AS (
    SELECT table_name, id, count(*) AS copies, count(*) FILTER (NOT valid) AS invalid
    FROM ${staged_ids}
    WHERE id IS NOT NULL AND priced AND NOT (is_stored AND table_name IN ('dim_date', 'fact_sales'))
    GROUP BY ALL
),
verdict AS (SELECT count(*) = 0 FROM candidates WHERE copies > 1 OR invalid > 0)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS candidate_rows,
    coalesce(sum(invalid), 0)::BIGINT AS invalid_rows,
    count(*) FILTER (copies > 1) AS repeated_ids, (FROM verdict) AS committed,
    if((FROM verdict), t.rows_after, rows_before) AS rows_after
FROM ${warehouse_transform} t LEFT JOIN candidates USING (table_name)
GROUP BY table_name, rows_before, t.rows_after
