-- The staged sales that load once the staged dimensions have been merged.
SELECT DISTINCT ON (id) *
FROM ${typed_sales}
WHERE valid AND id NOT IN (SELECT upper(rtrim(sale_id, ' ')) FROM fact_sales)
    AND date_key IN (SELECT date_key FROM dim_date UNION SELECT date_key FROM ${typed_dates} WHERE valid)
    AND upper(product_id) IN (
        SELECT upper(rtrim(product_id, ' ')) FROM dim_product UNION SELECT id FROM ${typed_products} WHERE valid)
    AND upper(store_id) IN (
        SELECT upper(rtrim(store_id, ' ')) FROM dim_store UNION SELECT id FROM ${typed_stores} WHERE valid)
ORDER BY arrival
