WITH fields AS (
    SELECT topic, record_ts,
           unnest(json_keys(body)) AS field_name, unnest(json_type(body, '$.*')) AS kind
    FROM (@changes)
), types AS (
    SELECT topic, field_name,
           CASE WHEN kind IN ('BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
                WHEN kind = 'VARCHAR' THEN 'string'
                ELSE 'number' END AS json_type,
           count(*) AS record_count, min(record_ts) AS first_seen, max(record_ts) AS last_seen
    FROM fields
    WHERE kind <> 'NULL'
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY topic, field_name ORDER BY record_count DESC, json_type) = 1
           AS is_usual
FROM types
QUALIFY count(*) OVER (PARTITION BY topic, field_name) > 1
