SELECT file_name, count(*) AS record_count, count(*) FILTER (coalesce(rtrim(sale_id, ' '), '') = '') AS missing_ids,
    coalesce(sum(try_cast(regexp_extract(revenue_aud, '^ *[+-]?(\d+\.?\d*|\.\d+) *$') AS DECIMAL(12,2))), 0)
        ::DECIMAL(22,2) AS revenue_aud
FROM (SELECT file_name, v[1] AS sale_id, v[10] AS revenue_aud FROM ${delivery_records} WHERE feed = 'sales')
GROUP BY file_name
