SELECT topic, record_key,
       count(*) AS record_count,
       count(DISTINCT record_partition) AS partition_count,
       count(*) FILTER (newest > change_ms) AS overtaken_count
FROM (
    SELECT *, max(change_ms) OVER (PARTITION BY topic, record_key, record_partition
                                   ORDER BY record_offset) AS newest
    FROM (@changes)
    WHERE record_key IS NOT NULL
)
GROUP BY topic, record_key
HAVING partition_count > 1 OR overtaken_count > 0
