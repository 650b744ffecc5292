-- The store dimension after a load, without the keys and stamps that it gives to new rows.
WITH sent AS (SELECT DISTINCT ON (id) * FROM ${typed_stores} WHERE valid ORDER BY arrival DESC),
merged AS (
    SELECT d.* REPLACE (
            coalesce(s.store_name, d.store_name) AS store_name,
            if(id IS NULL, d.floor_area_sqm, s.floor_area_sqm) AS floor_area_sqm,
            coalesce(s.is_active, d.is_active) AS is_active),
        if(id IS NULL, 'kept', 'updated') AS action
    FROM dim_store d LEFT JOIN sent s ON id = upper(rtrim(d.store_id, ' '))
    UNION ALL BY NAME
    SELECT *, 'inserted' AS action FROM sent ANTI JOIN dim_store d ON id = upper(rtrim(d.store_id, ' '))
)
SELECT store_id, store_name, postcode, open_date, floor_area_sqm, is_active, action,
    if(action <> 'inserted', COLUMNS('city|state|store_type'), first(COLUMNS('city|state|store_type')) OVER (
        PARTITION BY upper(rtrim(COLUMNS('city|state|store_type'), ' '))
        ORDER BY action = 'inserted', COLUMNS('city|state|store_type')))
FROM merged
