SELECT * FROM (VALUES
    ('date', ['date_id', 'date', 'day', 'month', 'month_name', 'quarter', 'year', 'financial_year', 'week_of_year',
        'day_of_week', 'is_weekend', 'is_public_holiday', 'is_eofy_month', 'season']),
    ('supplier', ['supplier_id', 'supplier_name', 'country', 'category', 'lead_time_days', 'reliability_score',
        'contract_start', 'payment_terms_days', 'is_preferred']),
    ('product', ['product_id', 'product_name', 'category', 'subcategory', 'brand', 'supplier_id', 'unit_cost_aud',
        'unit_price_aud', 'weight_kg', 'country_of_origin', 'is_active']),
    ('store', ['store_id', 'store_name', 'city', 'state', 'postcode', 'store_type', 'open_date', 'floor_area_sqm',
        'is_active']),
    ('sales', ['sale_id', 'date_id', 'product_id', 'store_id', 'channel', 'quantity', 'unit_price_aud', 'discount_pct',
        'net_unit_price', 'revenue_aud', 'cost_aud', 'gross_profit_aud', 'gst_aud', 'payment_method'])
) AS feeds(feed, declared)
