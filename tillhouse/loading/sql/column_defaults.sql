SELECT feed, file_name,
    CASE
        WHEN feed = 'product' THEN (defaulted OR coalesce(rtrim(v[11], ' ') IN ('Y', 'y'), false))::VARCHAR
        WHEN defaulted THEN '0.00'
        WHEN v[8] SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+) *' THEN try_cast(v[8] AS DECIMAL(5,2))::VARCHAR
    END AS value,
    column_name, defaulted, count(*) AS record_count
FROM (
    SELECT *, if(feed = 'sales', 'discount_pct', 'is_active') AS column_name,
        list_position(header, column_name) IS NULL AS defaulted
    FROM ${delivery_records}
    WHERE feed IN ('sales', 'product')
)
GROUP BY ALL
