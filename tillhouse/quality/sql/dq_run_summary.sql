SELECT run_id, strftime(min(run_datetime), '%Y-%m-%d %H:%M:%S') AS started,
    (epoch_us(max(run_datetime)) - epoch_us(min(run_datetime))) // 1000 AS duration_ms, count(*) AS check_count,
    count(*) FILTER (outcome = 'PASS') AS pass_count, count(*) FILTER (outcome = 'FAIL') AS fail_count,
    count(*) FILTER (outcome = 'WARN') AS warn_count,
    ${exact2: 100 * pass_count / check_count}::DECIMAL(5,2) AS pass_rate_pct,
    coalesce(sum(records_failed), 0)::BIGINT AS records_failed
FROM (SELECT *, upper(rtrim(status, ' ')) AS outcome FROM dq_log)
GROUP BY run_id
