SELECT supplier_id, supplier_name, country, category, lead_time_days, reliability_score, payment_terms_days,
    is_preferred,
    coalesce(products, 0) AS product_count, units::BIGINT AS total_units_ordered, cost::DECIMAL(22,2) AS total_cost_aud,
    ${exact2: 100 * profit / revenue} AS avg_margin_pct,
    if(reliability_score >= 0.95, 'Low Risk', if(reliability_score >= 0.85, 'Medium Risk', 'High Risk'))
        AS risk_category,
    if(lead_time_days <= 14, 'Fast (<= 14 days)',
        if(lead_time_days <= 30, 'Standard (15-30 days)', 'Long Lead (> 30 days)')) AS lead_time_band
FROM dim_supplier
LEFT JOIN (
    SELECT upper(rtrim(supplier_id, ' ')) AS id, count(DISTINCT product_key) AS products, sum(quantity) AS units,
        sum(cost_aud) AS cost, sum(gross_profit_aud) AS profit, sum(revenue_aud) AS revenue
    FROM dim_product LEFT JOIN fact_sales USING (product_key)
    GROUP BY id
) ON id = upper(rtrim(supplier_id, ' '))
