-- Staged sales as read, beside the `raw` row. `arrival` orders them, and `valid` tells whether they could be stored.
SELECT *, upper(sale_id) AS id,
    coalesce(len(sale_id) <= 20 AND len(channel) <= 50, false) AND greatest(len(payment_method), 0) <= 50
        AND date_key IS NOT NULL AND quantity + unit_price_aud + discount_pct + net_unit_price + revenue_aud + cost_aud
            + gross_profit_aud + gst_aud IS NOT NULL AS valid
FROM (
    SELECT stg_sales AS raw, load_datetime,
        row_number() OVER (ORDER BY load_datetime, list_transform([*COLUMNS(* EXCLUDE load_datetime)],
            lambda text: coalesce('+' || text, ''))) AS arrival,
        nullif(rtrim(COLUMNS(['sale_id', 'product_id', 'store_id', 'channel', 'payment_method']), ' '), ''),
        try_cast(regexp_extract(date_id, '^ *[+-]?\d+ *$') AS BIGINT) AS date_key,
        try_cast(regexp_extract(quantity, '^ *[+-]?\d+ *$') AS INT) AS quantity,
        try_cast(regexp_extract(discount_pct, '^ *[+-]?(\d+\.?\d*|\.\d+) *$') AS DECIMAL(5,2)) AS discount_pct,
        try_cast(regexp_extract(COLUMNS('unit_price|gst'), '^ *[+-]?(\d+\.?\d*|\.\d+) *$') AS DECIMAL(10,2)),
        try_cast(regexp_extract(COLUMNS('revenue|cost|profit'), '^ *[+-]?(\d+\.?\d*|\.\d+) *$') AS DECIMAL(12,2))
    FROM stg_sales
)
