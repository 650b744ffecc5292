-- Every line of the delivery with its CSV fields and the fields of its file's header.
SELECT *, first(fields) OVER file AS header, row_number() OVER file > 1 AND line_text <> '' AS is_record
FROM (
    SELECT *,
        list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
        ) AS fields
    FROM feed_lines
)
WINDOW file AS (PARTITION BY feed, file_name ORDER BY line_no)
