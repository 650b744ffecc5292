WITH sales AS ${typed_sales},
counts AS (
    SELECT count(*) AS checked, [
        count(*) - count(sale_id || date_key || product_id || store_id || revenue_aud || quantity),
        (SELECT count(*) FILTER (n > 1) FROM (SELECT count(*) AS n FROM sales GROUP BY id)),
        count(*) - count(*) FILTER (date_key IN (SELECT date_key FROM dim_date)),
        count(*) - count(*) FILTER (upper(product_id) IN (SELECT upper(rtrim(product_id, ' ')) FROM dim_product)),
        count(*) FILTER (revenue_aud < 0),
        count(*) FILTER (quantity < 1),
        count(*) FILTER (discount_pct NOT BETWEEN 0 AND 100)
    ] AS failed
    FROM sales
)
SELECT check_no, check_name, if(failed[check_no] = 0, 'PASS', 'FAIL') AS status, checked AS records_checked,
    failed[check_no] AS records_failed
FROM ${dq_run_suite} JOIN counts ON check_no <= len(failed)
