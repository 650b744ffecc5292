SELECT string_split(file_name, '/')[-1] AS file_name,
    v[1] AS sale_id, v[2] AS date_id, v[3] AS product_id, v[4] AS store_id, v[5] AS channel,
    v[6] AS quantity, v[7] AS unit_price_aud, v[8] AS discount_pct, v[9] AS net_unit_price, v[10] AS revenue_aud,
    v[11] AS cost_aud, v[12] AS gross_profit_aud, v[13] AS gst_aud, v[14] AS payment_method
FROM ${delivery_records}
WHERE feed = 'sales'
