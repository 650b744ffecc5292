SELECT * EXCLUDE (log_id, run_id, details, run_datetime),
    try_cast(if(records_checked > 0, ${exact2: 100 * records_failed::HUGEINT / records_checked}, 0) AS DECIMAL(5,2))
        AS failure_pct,
    details, run_datetime
FROM dq_log
QUALIFY rank() OVER (ORDER BY run_datetime DESC) = 1
