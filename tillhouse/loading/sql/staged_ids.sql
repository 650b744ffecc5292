-- The id and validity of every staged row, and whether the warehouse already holds the id.
SELECT 'dim_date' AS table_name, date_key::VARCHAR AS id, valid, true AS priced,
    date_key IN (SELECT date_key FROM dim_date) AS is_stored FROM ${typed_dates}
UNION ALL SELECT 'dim_supplier', id, valid, true,
    id IN (SELECT upper(rtrim(supplier_id, ' ')) FROM dim_supplier) FROM ${typed_suppliers}
UNION ALL SELECT 'dim_product', id, valid, unit_cost_aud + unit_price_aud IS NOT NULL,
    id IN (SELECT upper(rtrim(product_id, ' ')) FROM dim_product) FROM ${typed_products}
UNION ALL SELECT 'dim_store', id, valid, true,
    id IN (SELECT upper(rtrim(store_id, ' ')) FROM dim_store) FROM ${typed_stores}
UNION ALL SELECT 'fact_sales', id, valid, true,
    id IN (SELECT upper(rtrim(sale_id, ' ')) FROM fact_sales) FROM ${typed_sales}
