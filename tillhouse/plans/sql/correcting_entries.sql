-- The reversing and replacing sales of a first run of corrections, without their new keys and ids.
WITH accepted AS (
    SELECT f AS stored, s AS sent
    FROM (SELECT DISTINCT ON (id) * FROM ${typed_sales} WHERE valid ORDER BY arrival DESC) s
    JOIN fact_sales f ON id = upper(rtrim(f.sale_id, ' '))
    WHERE f.sale_key IN (SELECT sale_key FROM ${ignored_sale_corrections})
        AND s.date_key IN (SELECT date_key FROM dim_date) AND f.quantity > -2147483648
)
SELECT stored.sale_key AS original_sale_key, 'reversal' AS entry, stored.date_key, stored.product_key,
    stored.store_key, stored.channel, -stored.quantity AS quantity, stored.unit_price_aud, stored.discount_pct,
    stored.net_unit_price, -stored.revenue_aud AS revenue_aud, -stored.cost_aud AS cost_aud,
    -stored.gross_profit_aud AS gross_profit_aud, -stored.gst_aud AS gst_aud, stored.payment_method
FROM accepted
UNION ALL
SELECT stored.sale_key, 'replacement', sent.date_key, stored.product_key, stored.store_key, stored.channel,
    sent.quantity, sent.unit_price_aud, sent.discount_pct, sent.net_unit_price, sent.revenue_aud, sent.cost_aud,
    sent.gross_profit_aud, sent.gst_aud, stored.payment_method
FROM accepted
