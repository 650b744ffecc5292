SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d::DATE AS full_date, day(d)::SMALLINT AS day,
    month(d)::SMALLINT AS month, monthname(d) AS month_name, 'Q' || quarter(d) AS quarter, year(d)::SMALLINT AS year,
    strftime(d - INTERVAL 6 MONTH, 'FY%Y/') || strftime(d + INTERVAL 6 MONTH, '%y') AS financial_year,
    week(d)::SMALLINT AS week_of_year, dayname(d) AS day_of_week, isodow(d) > 5 AS is_weekend,
    strftime(d, '%m-%d') IN ('01-01', '01-26', '04-25', '12-25', '12-26') AS is_public_holiday,
    month(d) = 6 AS is_eofy_month,
    ['Summer', 'Autumn', 'Winter', 'Spring'][quarter(d + INTERVAL 1 MONTH)] AS season
FROM generate_series(DATE '2015-07-01', DATE '2035-06-30', INTERVAL 1 DAY) AS days(d)
WHERE d NOT IN (SELECT full_date FROM dim_date)
