SELECT table_name, row_count AS rows_before,
    (SELECT count(DISTINCT file_name) FROM feed_lines l WHERE l.feed = f.feed) AS file_count,
    coalesce(records, 0) AS rows_after, coalesce(nulls, 0)::BIGINT AS null_cells
FROM ${feed_columns} f
JOIN ${table_row_counts} ON table_name = 'stg_' || f.feed
LEFT JOIN (
    SELECT feed, count(*) AS records, sum(len(v) - list_count(v)) AS nulls FROM ${delivery_records} GROUP BY feed
) USING (feed)
