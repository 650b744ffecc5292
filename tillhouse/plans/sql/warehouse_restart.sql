SELECT date_key, count(*) AS sale_count, count(*) FILTER (is_new) AS new_sales, count(DISTINCT id) AS distinct_ids,
    count(*) AS distinct_keys, sum(revenue_aud)::DECIMAL(22,2) AS revenue_aud, 0::BIGINT AS new_orphans
FROM (
    SELECT date_key, upper(rtrim(sale_id, ' ')) AS id, revenue_aud, false AS is_new FROM fact_sales
    UNION ALL
    SELECT date_key, id, revenue_aud, true FROM ${sales_added_by_transform}
)
GROUP BY date_key
