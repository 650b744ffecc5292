-- A streak and the pass that ends it have the same number of passes before them.
SELECT first(log_id ORDER BY run_datetime, log_id) AS first_log_id, table_name, check_name,
    min(run_datetime) AS started_at, max(run_datetime) FILTER (NOT passed) AS last_seen_at,
    count(*) FILTER (NOT passed) AS run_count, max(records_failed) FILTER (NOT passed) AS peak_failed,
    max(run_datetime) FILTER (passed) AS cleared_at
FROM (
    SELECT *, upper(rtrim(status, ' ')) = 'PASS' AS passed,
        sum(passed::INT) OVER (PARTITION BY table_name, check_name ORDER BY run_datetime, log_id) - passed::INT
            AS passes
    FROM dq_log
)
GROUP BY table_name, check_name, passes
HAVING run_count > 0
