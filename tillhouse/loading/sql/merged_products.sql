-- The product dimension after a load, without the keys and stamps that it gives to new rows.
WITH sent AS (SELECT DISTINCT ON (id) * FROM ${typed_products} WHERE valid ORDER BY arrival DESC),
merged AS (
    SELECT d.* REPLACE (
            coalesce(s.product_name, d.product_name) AS product_name,
            coalesce(s.unit_cost_aud, d.unit_cost_aud) AS unit_cost_aud,
            coalesce(s.unit_price_aud, d.unit_price_aud) AS unit_price_aud,
            coalesce(s.is_active, d.is_active) AS is_active),
        if(id IS NULL, 'kept', 'updated') AS action
    FROM dim_product d LEFT JOIN sent s ON id = upper(rtrim(d.product_id, ' '))
    UNION ALL BY NAME
    SELECT *, 'inserted' AS action FROM sent ANTI JOIN dim_product d ON id = upper(rtrim(d.product_id, ' '))
)
SELECT product_id, product_name, supplier_id, unit_cost_aud, unit_price_aud, weight_kg, is_active, action,
    try_cast(${exact2: 100 * (unit_price_aud - unit_cost_aud) / unit_price_aud} AS DECIMAL(5,2)) AS margin_pct,
    if(action <> 'inserted', COLUMNS('category|brand|origin'), first(COLUMNS('category|brand|origin')) OVER (
        PARTITION BY upper(rtrim(COLUMNS('category|brand|origin'), ' '))
        ORDER BY action = 'inserted', COLUMNS('category|brand|origin')))
FROM merged
