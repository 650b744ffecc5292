WITH sales AS (
    SELECT *, false AS is_staged FROM fact_sales
    UNION ALL BY NAME
    SELECT *, true AS is_staged FROM ${typed_sales} WHERE valid
), amounts AS (
    SELECT is_staged,
        unnest(['quantity', 'unit_price_aud', 'discount_pct', 'revenue_aud', 'gross_profit_aud']) AS column_name,
        trunc(unnest([quantity, unit_price_aud, discount_pct, revenue_aud, gross_profit_aud]))::BIGINT AS whole
    FROM sales
), cells AS (
    SELECT is_staged, column_name, (sign(whole) * (1::BIGINT << (len(bin(abs(whole))) - 1)))::TEXT AS band FROM amounts
    UNION ALL
    SELECT is_staged, unnest(['channel', 'payment_method']), upper(rtrim(unnest([channel, payment_method]), ' '))
    FROM sales
), bands AS (
    SELECT column_name, band, count_if(NOT is_staged) AS old_rows, count_if(is_staged) AS new_rows,
        sum(old_rows) OVER (PARTITION BY column_name) AS old_size,
        sum(new_rows) OVER (PARTITION BY column_name) AS new_size,
        abs(old_rows * new_size - new_rows * old_size) AS distance
    FROM cells
    GROUP BY column_name, band
), sums AS (
    SELECT column_name, sum(distance) AS distances, sum(if(old_rows = 0, new_rows, 0))::BIGINT AS unseen_rows
    FROM bands
    GROUP BY column_name
)
SELECT DISTINCT ON (column_name) column_name, ${exact2: 50 * distances / old_size * new_size} AS shift_pct,
    if(shift_pct > 10, 'WARN', 'PASS') AS status, unseen_rows, band,
    ${exact2: 100 * old_rows / old_size} AS stored_share_pct, ${exact2: 100 * new_rows / new_size} AS staged_share_pct
FROM bands JOIN sums USING (column_name)
ORDER BY distance DESC, band DESC NULLS LAST
