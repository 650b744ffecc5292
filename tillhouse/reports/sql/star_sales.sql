-- The sales that have a date, a product and a store, with their attributes.
SELECT f.*, d.* EXCLUDE (date_key), category, subcategory, brand, store_id, state, city, store_type
FROM fact_sales f JOIN dim_date d USING (date_key) JOIN dim_product USING (product_key) JOIN dim_store USING (store_key)
