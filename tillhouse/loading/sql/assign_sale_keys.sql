SELECT id AS sale_id,
    coalesce(f.sale_key, (SELECT coalesce(max(sale_key), 0) FROM fact_sales)
        + row_number() OVER (PARTITION BY f.sale_key IS NULL ORDER BY id)) AS sale_key,
    f.sale_key IS NULL AS is_new
FROM (SELECT DISTINCT id FROM ${typed_sales} WHERE id IS NOT NULL)
LEFT JOIN fact_sales f ON upper(rtrim(f.sale_id, ' ')) = id
