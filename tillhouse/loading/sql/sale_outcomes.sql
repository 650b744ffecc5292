-- Every staged sale with what the load makes of it.
SELECT *,
    coalesce(problem, if(arrival = min(arrival) OVER (PARTITION BY id, problem), 'inserted', 'duplicate')) AS outcome
FROM (
    SELECT s.*, product_key, store_key,
        CASE
            WHEN id IS NULL THEN 'missing_id'
            WHEN id IN (SELECT upper(rtrim(sale_id, ' ')) FROM fact_sales) THEN 'already_loaded'
            WHEN NOT valid THEN 'invalid_value'
            WHEN product_key IS NULL THEN 'unknown_product'
            WHEN store_key IS NULL THEN 'unknown_store'
            WHEN date_key NOT IN (SELECT date_key FROM dim_date) THEN 'unknown_date'
        END AS problem
    FROM ${typed_sales} s
    LEFT JOIN dim_product p ON upper(rtrim(p.product_id, ' ')) = upper(s.product_id)
    LEFT JOIN dim_store t ON upper(rtrim(t.store_id, ' ')) = upper(s.store_id)
)
