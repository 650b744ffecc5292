SELECT r.run_id, finished_at,
    count(*) FILTER (outcome = 'PASS') AS pass_count, count(*) FILTER (outcome = 'FAIL') AS fail_count,
    count(*) FILTER (outcome = 'WARN') AS warn_count, count(*) FILTER (l.run_id <> r.run_id) AS foreign_rows,
    own_rows - count(*) FILTER (l.run_id = r.run_id) AS missed_rows
FROM (SELECT run_id, max(run_datetime) AS finished_at, count(*) AS own_rows FROM dq_log GROUP BY run_id) r
JOIN (SELECT *, upper(rtrim(status, ' ')) AS outcome FROM dq_log) l
    ON run_datetime BETWEEN finished_at - INTERVAL 10 SECOND AND finished_at
GROUP BY r.run_id, finished_at, own_rows
