-- The sales that the stream appends, without the keys that it gives them.
SELECT * EXCLUDE (channel, unit_price_aud, net_unit_price, payment_method) FROM ${inserted_sales}
