-- The supplier dimension after a load, without the keys and stamps that it gives to new rows.
WITH sent AS (SELECT DISTINCT ON (id) * FROM ${typed_suppliers} WHERE valid ORDER BY arrival DESC),
merged AS (
    SELECT d.* REPLACE (
            coalesce(s.supplier_name, d.supplier_name) AS supplier_name,
            if(id IS NULL, d.reliability_score, s.reliability_score) AS reliability_score,
            coalesce(s.is_preferred, d.is_preferred) AS is_preferred),
        if(id IS NULL, 'kept', 'updated') AS action
    FROM dim_supplier d LEFT JOIN sent s ON id = upper(rtrim(d.supplier_id, ' '))
    UNION ALL BY NAME
    SELECT *, 'inserted' AS action FROM sent ANTI JOIN dim_supplier d ON id = upper(rtrim(d.supplier_id, ' '))
)
SELECT supplier_id, supplier_name, lead_time_days, reliability_score, contract_start, payment_terms_days, is_preferred,
    action,
    if(action <> 'inserted', COLUMNS('country|category'), first(COLUMNS('country|category')) OVER (
        PARTITION BY upper(rtrim(COLUMNS('country|category'), ' '))
        ORDER BY action = 'inserted', COLUMNS('country|category')))
FROM merged
