-- The delivery's records, with the values of the declared columns picked by header name.
SELECT feed, file_name, header, list_transform(declared, lambda name: fields[list_position(header, name)]) AS v
FROM ${delivery_lines} JOIN ${feed_columns} USING (feed)
WHERE is_record
