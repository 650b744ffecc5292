WITH pairs AS (
    SELECT 'dim_supplier' AS table_name, d.supplier_id AS business_id,
        unnest(['country', 'category', 'lead_time_days', 'contract_start', 'payment_terms_days']) AS column_name,
        unnest([d.country, d.category, d.lead_time_days::TEXT, d.contract_start::TEXT, d.payment_terms_days::TEXT])
            AS stored_value,
        unnest([s.country, s.category, s.lead_time_days::TEXT, s.contract_start::TEXT, s.payment_terms_days::TEXT])
            AS staged_value
    FROM (SELECT DISTINCT ON (id) * FROM ${typed_suppliers} WHERE valid ORDER BY arrival DESC) s
    JOIN dim_supplier d ON id = upper(rtrim(d.supplier_id, ' '))
    UNION ALL
    SELECT 'dim_product', d.product_id,
        unnest(['category', 'subcategory', 'brand', 'supplier_id', 'weight_kg', 'country_of_origin']),
        unnest([d.category, d.subcategory, d.brand, d.supplier_id, d.weight_kg::TEXT, d.country_of_origin]),
        unnest([s.category, s.subcategory, s.brand, s.supplier_id, s.weight_kg::TEXT, s.country_of_origin])
    FROM (SELECT DISTINCT ON (id) * FROM ${typed_products} WHERE valid ORDER BY arrival DESC) s
    JOIN dim_product d ON id = upper(rtrim(d.product_id, ' '))
    UNION ALL
    SELECT 'dim_store', d.store_id,
        unnest(['city', 'state', 'postcode', 'store_type', 'open_date']),
        unnest([d.city, d.state, d.postcode, d.store_type, d.open_date::TEXT]),
        unnest([s.city, s.state, s.postcode, s.store_type, s.open_date::TEXT])
    FROM (SELECT DISTINCT ON (id) * FROM ${typed_stores} WHERE valid ORDER BY arrival DESC) s
    JOIN dim_store d ON id = upper(rtrim(d.store_id, ' '))
)
SELECT * FROM pairs WHERE upper(rtrim(stored_value, ' ')) IS DISTINCT FROM upper(staged_value)
