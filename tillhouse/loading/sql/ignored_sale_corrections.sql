SELECT f.sale_key, f.sale_id,
    concat_ws(',',
        if(s.date_key <> f.date_key, 'date_key', NULL),
        if(s.quantity <> f.quantity, 'quantity', NULL),
        if(s.unit_price_aud <> f.unit_price_aud, 'unit_price_aud', NULL),
        if(s.discount_pct <> f.discount_pct, 'discount_pct', NULL),
        if(s.net_unit_price <> f.net_unit_price, 'net_unit_price', NULL),
        if(s.revenue_aud <> f.revenue_aud, 'revenue_aud', NULL),
        if(s.cost_aud <> f.cost_aud, 'cost_aud', NULL),
        if(s.gross_profit_aud <> f.gross_profit_aud, 'gross_profit_aud', NULL),
        if(s.gst_aud <> f.gst_aud, 'gst_aud', NULL)) AS changed_columns,
    s.quantity::BIGINT - f.quantity AS quantity_change,
    (s.revenue_aud - f.revenue_aud)::DECIMAL(22,2) AS revenue_change, s.load_datetime AS resent_at
FROM (SELECT DISTINCT ON (id) * FROM ${typed_sales} WHERE valid ORDER BY arrival DESC) s
JOIN fact_sales f ON id = upper(rtrim(f.sale_id, ' '))
WHERE changed_columns <> ''
