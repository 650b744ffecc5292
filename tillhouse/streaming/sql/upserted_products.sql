-- The product dimension after every valid staged row was merged in turn, without the keys given to new rows.
WITH sent AS (FROM ${typed_products} WHERE valid),
versions AS (
    SELECT *, upper(rtrim(product_id, ' ')) AS id, 0 AS arrival FROM dim_product
    UNION ALL BY NAME
    FROM sent
)
SELECT id AS product_id, last(COLUMNS('product_name|unit_cost_aud|unit_price_aud|is_active') ORDER BY arrival),
    first(COLUMNS('supplier_id|weight_kg') ORDER BY arrival), min(arrival) > 0 AS is_new
FROM versions
GROUP BY id
