SELECT view_name, row_count, amount::DECIMAL(22,2) AS control_total
FROM (
    SELECT 'vw_sales_monthly' AS view_name, count(*) AS row_count,
        sum(total_revenue_aud) AS amount FROM ${sales_monthly}
    UNION ALL SELECT 'vw_sales_yoy', count(*), sum(current_revenue) FROM ${sales_yoy}
    UNION ALL SELECT 'vw_product_performance', count(*), sum(total_revenue_aud) FROM ${product_performance}
    UNION ALL SELECT 'vw_store_performance', count(*), sum(total_revenue_aud) FROM ${store_performance}
    UNION ALL SELECT 'vw_seasonality', count(*), sum(revenue_aud) FROM ${seasonality}
    UNION ALL SELECT 'vw_supplier_analysis', count(*), sum(total_cost_aud) FROM ${supplier_analysis}
    UNION ALL SELECT 'vw_dq_latest_results', count(*), sum(records_failed)::DECIMAL(22,2) FROM ${dq_latest_results}
)
