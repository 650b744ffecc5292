WITH outcomes AS ${sale_outcomes}
SELECT DISTINCT ON (id) id AS sale_id, outcome AS first_reason, date_key, upper(product_id) AS product_id,
    upper(store_id) AS store_id, quantity, revenue_aud
FROM outcomes
WHERE id NOT IN (SELECT id FROM outcomes WHERE outcome = 'inserted')
    AND raw IN (SELECT raw FROM ${sales_added_by_transform})
