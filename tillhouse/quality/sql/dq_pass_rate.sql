SELECT *, if(records_checked > 0, ${exact2: 100 * records_failed::HUGEINT / records_checked}, 0) AS failure_pct
FROM (
    SELECT table_name, check_name, date_trunc('month', run_datetime)::DATE AS month_start, count(*) AS times_run,
        count(*) FILTER (upper(rtrim(status, ' ')) = 'PASS') AS times_passed,
        ${exact2: 100 * times_passed / times_run}::DECIMAL(5,2) AS pass_rate_pct,
        coalesce(sum(records_checked), 0)::BIGINT AS records_checked,
        coalesce(sum(records_failed), 0)::BIGINT AS records_failed
    FROM dq_log
    GROUP BY table_name, check_name, month_start
)
