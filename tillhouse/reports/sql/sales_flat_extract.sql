SELECT sale_key, sale_id, full_date, year, month, financial_year, store_id, state, product_id, p.category, brand,
    supplier_name, channel, payment_method, quantity, revenue_aud, gross_profit_aud, gst_aud
FROM fact_sales
LEFT JOIN dim_date USING (date_key)
LEFT JOIN dim_store USING (store_key)
LEFT JOIN dim_product p USING (product_key)
LEFT JOIN dim_supplier s ON upper(rtrim(s.supplier_id, ' ')) = upper(rtrim(p.supplier_id, ' '))
