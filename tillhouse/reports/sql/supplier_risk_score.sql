SELECT financial_year, p.category, count(DISTINCT supplier_key) AS supplier_count,
    sum(if(supplier_key IS NULL, 0, cost_aud))::DECIMAL(22,2) AS scored_cost_aud,
    sum(if(supplier_key IS NULL, cost_aud, 0))::DECIMAL(22,2) AS unscored_cost_aud,
    ${exact4: sum(cost_aud * (1 - reliability_score)) / scored_cost_aud} AS risk_score
FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product p USING (product_key)
LEFT JOIN dim_supplier s
    ON upper(rtrim(s.supplier_id, ' ')) = upper(rtrim(p.supplier_id, ' ')) AND reliability_score IS NOT NULL
GROUP BY financial_year, p.category
