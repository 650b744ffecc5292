SELECT year, quarter, state, sum(revenue_aud)::DECIMAL(22,2) AS revenue_aud,
    sum(greatest(gst_aud, 0))::DECIMAL(22,2) AS gst_collected, sum(least(gst_aud, 0))::DECIMAL(22,2) AS gst_refunded,
    sum(gst_aud)::DECIMAL(22,2) AS gst_net, sum(round(f.revenue_aud * 0.1, 2))::DECIMAL(22,2) AS gst_expected,
    count(*) FILTER (gst_aud <> round(f.revenue_aud * 0.1, 2)) AS mismatched_sales
FROM fact_sales f LEFT JOIN dim_date USING (date_key) LEFT JOIN dim_store USING (store_key)
GROUP BY ALL
