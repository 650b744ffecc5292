WITH cells AS (
    SELECT 'date' AS feed, * FROM stg_date UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS(* EXCLUDE load_datetime)))
    UNION ALL
    SELECT 'supplier', * FROM stg_supplier UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS(* EXCLUDE load_datetime)))
    UNION ALL
    SELECT 'product', * FROM stg_product UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS(* EXCLUDE load_datetime)))
    UNION ALL
    SELECT 'store', * FROM stg_store UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS(* EXCLUDE load_datetime)))
    UNION ALL
    SELECT 'sales', * FROM stg_sales UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS(* EXCLUDE load_datetime)))
),
judged AS (
    SELECT feed, name, raw, load_datetime, nullif(rtrim(raw, ' '), '') AS text,
        regexp_extract(text, '^ *[+-]?\d+$') AS whole, regexp_extract(text, '^ *[+-]?(\d+\.?\d*|\.\d+)$') AS amount,
        CASE
            WHEN name LIKE 'is_%' THEN text IN ('Y', 'y', 'N', 'n')
            WHEN name IN ('date', 'contract_start', 'open_date')
                THEN try_cast(regexp_extract(text, '^ *\d{4}-\d\d-\d\d$') AS DATE) IS NOT NULL
            WHEN name = 'date_id' THEN try_cast(whole AS BIGINT) IS NOT NULL
            WHEN name IN ('day', 'month', 'year', 'week_of_year') THEN try_cast(whole AS SMALLINT) IS NOT NULL
            WHEN name SIMILAR TO '.*_days|floor_area_sqm|quantity' THEN try_cast(whole AS INT) IS NOT NULL
            WHEN name = 'reliability_score' THEN try_cast(amount AS DECIMAL(4,2)) IS NOT NULL
            WHEN name IN ('weight_kg', 'discount_pct') THEN try_cast(amount AS DECIMAL(5,2)) IS NOT NULL
            WHEN name SIMILAR TO '.*unit_.*|gst_aud' THEN try_cast(amount AS DECIMAL(10,2)) IS NOT NULL
            WHEN name SIMILAR TO '.*_aud' THEN try_cast(amount AS DECIMAL(12,2)) IS NOT NULL
        END AS readable,
        CASE
            WHEN readable IS NOT NULL THEN NULL
            WHEN name = 'quarter' THEN 2
            WHEN name = 'state' THEN 3
            WHEN name IN ('financial_year', 'day_of_week', 'season', 'postcode') THEN 10
            WHEN name SIMILAR TO '.*_id|month_name' THEN 20
            WHEN name IN ('store_type', 'channel', 'payment_method') THEN 50
            ELSE if(name SIMILAR TO '.*_name', 200, 100)
        END AS allowed
    FROM cells
)
SELECT 'stg_' || feed AS table_name, name AS column_name, count(load_datetime) AS row_count,
    row_count - count(text) AS blank_count, count(text) FILTER (NOT readable) AS unreadable_count,
    count(*) FILTER (len(text) > allowed) AS too_long_count, max(len(raw))::INT AS max_length
FROM (SELECT feed, unnest(declared) AS name FROM ${feed_columns}) LEFT JOIN judged USING (feed, name)
GROUP BY feed, name
