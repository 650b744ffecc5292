-- Staged suppliers as read. `arrival` orders the rows, and `valid` tells whether they could be stored.
SELECT *, upper(supplier_id) AS id,
    coalesce(len(supplier_id) <= 20 AND len(supplier_name) <= 200, false)
        AND greatest(len(country), len(category), 0) <= 100 AS valid
FROM (
    SELECT row_number() OVER (ORDER BY load_datetime, list_transform([*COLUMNS(* EXCLUDE load_datetime)],
            lambda text: coalesce('+' || text, ''))) AS arrival,
        nullif(rtrim(COLUMNS(['supplier_id', 'supplier_name', 'country', 'category']), ' '), ''),
        try_cast(regexp_extract(COLUMNS('_days$'), '^ *[+-]?\d+ *$') AS INT),
        try_cast(regexp_extract(COLUMNS('reliability_score'), '^ *[+-]?(\d+\.?\d*|\.\d+) *$') AS DECIMAL(4,2)),
        try_cast(regexp_extract(contract_start, '^ *\d{4}-\d\d-\d\d *$') AS DATE) AS contract_start,
        coalesce(rtrim(is_preferred, ' ') IN ('Y', 'y'), false) AS is_preferred
    FROM stg_supplier
)
