-- Staged days as read. `arrival` orders the rows, and `valid` tells whether they could be stored.
SELECT *,
    date_key + day + month + year + week_of_year IS NOT NULL AND full_date IS NOT NULL
        AND coalesce(len(month_name) <= 20 AND len(quarter) <= 2 AND len(financial_year) <= 10
            AND len(day_of_week) <= 10 AND len(season) <= 10, false) AS valid
FROM (
    SELECT row_number() OVER (ORDER BY load_datetime, list_transform([*COLUMNS(* EXCLUDE load_datetime)],
            lambda text: coalesce('+' || text, ''))) AS arrival,
        try_cast(regexp_extract(date_id, '^ *[+-]?\d+ *$') AS BIGINT) AS date_key,
        try_cast(regexp_extract(date, '^ *\d{4}-\d\d-\d\d *$') AS DATE) AS full_date,
        try_cast(regexp_extract(COLUMNS(['day', 'month', 'year', 'week_of_year']), '^ *[+-]?\d+ *$') AS SMALLINT),
        nullif(rtrim(COLUMNS(['month_name', 'quarter', 'financial_year', 'day_of_week', 'season']), ' '), ''),
        coalesce(rtrim(COLUMNS('^is_'), ' ') IN ('Y', 'y'), false)
    FROM stg_date
)
