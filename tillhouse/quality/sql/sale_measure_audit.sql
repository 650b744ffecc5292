SELECT *, (stored_value - derived_value)::DECIMAL(22,2) AS difference
FROM (
    SELECT sale_key, unnest(['net_unit_price', 'revenue_aud', 'gross_profit_aud', 'gst_aud']) AS measure, sale_id,
        unnest([net_unit_price, revenue_aud, gross_profit_aud, gst_aud])::DECIMAL(22,2) AS stored_value,
        unnest([
            round(unit_price_aud::DECIMAL(22,2) * (100 - discount_pct) * 0.01, 2),
            net_unit_price::DECIMAL(22,2) * quantity, revenue_aud - cost_aud, round(revenue_aud * 0.1, 2)
        ])::DECIMAL(22,2) AS derived_value
    FROM fact_sales
)
WHERE stored_value <> derived_value
