WITH merged AS (
    SELECT *, 'kept' AS action FROM dim_date
    UNION ALL BY NAME
    (SELECT DISTINCT ON (date_key) * EXCLUDE (arrival, valid), 'inserted' AS action
    FROM ${typed_dates} ANTI JOIN dim_date USING (date_key) WHERE valid ORDER BY arrival)
),
folded AS (
    SELECT * EXCLUDE (month_name, quarter, financial_year, day_of_week, season),
        if(action = 'kept', COLUMNS('month_name|quarter|financial_year|day_of_week|season'),
            first(COLUMNS('month_name|quarter|financial_year|day_of_week|season')) OVER (
                PARTITION BY upper(rtrim(COLUMNS('month_name|quarter|financial_year|day_of_week|season'), ' '))
                ORDER BY action = 'inserted', COLUMNS('month_name|quarter|financial_year|day_of_week|season')))
    FROM merged
)
SELECT date_key, full_date, day, month, month_name, quarter, year, financial_year, week_of_year, day_of_week,
    is_weekend, is_public_holiday, is_eofy_month, season, action
FROM folded
