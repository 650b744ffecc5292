SELECT id AS sale_id, kept.date_id, kept.product_id, kept.store_id, kept.quantity, kept.revenue_aud, kept.load_datetime,
    copies, versions, last_load_datetime
FROM (
    SELECT id, arg_min(raw, arrival) AS kept, count(*) AS copies, max(load_datetime) AS last_load_datetime,
        count(DISTINCT struct_update(raw, sale_id := '', load_datetime := 0)) AS versions
    FROM ${typed_sales}
    WHERE id IS NOT NULL
    GROUP BY id
)
