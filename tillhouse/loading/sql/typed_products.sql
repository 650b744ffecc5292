-- Staged products as read. `arrival` orders the rows, and `valid` tells whether they could be stored.
SELECT *, upper(product_id) AS id,
    coalesce(len(product_id) <= 20 AND len(product_name) <= 200 AND len(category) <= 100 AND len(subcategory) <= 100,
        false)
        AND unit_cost_aud + unit_price_aud IS NOT NULL AND greatest(len(supplier_id), 0) <= 20
        AND greatest(len(brand), len(country_of_origin), 0) <= 100 AS valid
FROM (
    SELECT row_number() OVER (ORDER BY load_datetime, list_transform([*COLUMNS(* EXCLUDE load_datetime)],
            lambda text: coalesce('+' || text, ''))) AS arrival,
        nullif(rtrim(COLUMNS('_id$|product_name|category|brand|country_of_origin'), ' '), ''),
        try_cast(regexp_extract(COLUMNS('_aud$'), '^ *[+-]?(\d+\.?\d*|\.\d+) *$') AS DECIMAL(10,2)),
        try_cast(regexp_extract(weight_kg, '^ *[+-]?(\d+\.?\d*|\.\d+) *$') AS DECIMAL(5,2)) AS weight_kg,
        coalesce(rtrim(is_active, ' ') IN ('Y', 'y'), false) AS is_active
    FROM stg_product
)
