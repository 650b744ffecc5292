SELECT *, ${exact2: 100 * total_cost_aud / sum(total_cost_aud) OVER ()} AS cost_share_pct
FROM (
    SELECT risk_category, lead_time_band, count(*) AS supplier_count, count(*) FILTER (is_preferred) AS preferred_count,
        sum(product_count)::BIGINT AS product_count, coalesce(sum(total_cost_aud), 0)::DECIMAL(22,2) AS total_cost_aud,
        ${exact2: sum(lead_time_days) / count(lead_time_days)} AS avg_lead_time_days
    FROM ${supplier_analysis}
    GROUP BY ALL
)
