WITH lines AS (
    SELECT feed, file_name, is_record, fields,
        list_transform(header, lambda name: upper(rtrim(coalesce(name, ''), ' '))) AS names,
        list_transform(declared, lambda name: upper(name)) AS wanted,
        len(list_filter(names, lambda name: name NOT IN wanted))::INT AS unknown_columns,
        len(list_filter(wanted, lambda name: name NOT IN names))::INT AS absent_columns,
        unknown_columns = 0 AND list_unique(names) = len(names) AS accepted,
        len(list_filter(wanted, lambda name: fields[list_position(names, name)] IS NULL)) AS nulls
    FROM ${delivery_lines} JOIN ${feed_columns} USING (feed)
)
SELECT feed, file_name, accepted, unknown_columns, absent_columns,
    count(*) FILTER (accepted AND is_record) AS rows_loaded,
    sum(if(accepted AND is_record, nulls, 0))::BIGINT AS null_cells
FROM lines
GROUP BY ALL
