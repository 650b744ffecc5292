SELECT year, month, month_name, financial_year, quarter, season, state, city, store_type, category, subcategory, brand,
    channel, payment_method, count(*) AS transaction_count, sum(quantity)::BIGINT AS units_sold,
    sum(COLUMNS('^(revenue|cost|gross_profit|gst)_aud$'))::DECIMAL(22,2) AS "total_\0",
    ${exact2: sum(discount_pct) / count(*)} AS avg_discount_pct,
    ${exact2: sum(net_unit_price) / count(*)} AS avg_selling_price,
    ${exact2: 100 * sum(gross_profit_aud) / sum(revenue_aud)} AS gross_margin_pct
FROM ${star_sales}
GROUP BY ALL
