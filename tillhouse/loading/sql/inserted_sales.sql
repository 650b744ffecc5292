-- The sales that a load appends, without the key and the stamp that it gives them.
WITH new AS (SELECT * FROM ${sale_outcomes} WHERE outcome = 'inserted'),
labels AS (SELECT 1 AS rank, channel, payment_method FROM fact_sales UNION SELECT 2, channel, payment_method FROM new)
SELECT sale_id, date_key, product_key, store_key,
    (SELECT first(channel ORDER BY rank, channel) FROM labels l
        WHERE upper(rtrim(l.channel, ' ')) = upper(new.channel)) AS channel,
    quantity, unit_price_aud, discount_pct, net_unit_price, revenue_aud, cost_aud, gross_profit_aud, gst_aud,
    (SELECT first(payment_method ORDER BY rank, payment_method) FROM labels l
        WHERE upper(rtrim(l.payment_method, ' ')) = upper(new.payment_method)) AS payment_method
FROM new
