-- Staged stores as read. `arrival` orders the rows, and `valid` tells whether they could be stored.
SELECT *, upper(store_id) AS id,
    coalesce(len(store_id) <= 20 AND len(store_name) <= 200 AND len(city) <= 100 AND len(state) <= 3, false)
        AND greatest(len(postcode), 0) <= 10 AND greatest(len(store_type), 0) <= 50 AS valid
FROM (
    SELECT row_number() OVER (ORDER BY load_datetime, list_transform([*COLUMNS(* EXCLUDE load_datetime)],
            lambda text: coalesce('+' || text, ''))) AS arrival,
        nullif(rtrim(COLUMNS('^store_|city|state|postcode'), ' '), ''),
        try_cast(regexp_extract(open_date, '^ *\d{4}-\d\d-\d\d *$') AS DATE) AS open_date,
        try_cast(regexp_extract(floor_area_sqm, '^ *[+-]?\d+ *$') AS INT) AS floor_area_sqm,
        coalesce(rtrim(is_active, ' ') IN ('Y', 'y'), false) AS is_active
    FROM stg_store
)
