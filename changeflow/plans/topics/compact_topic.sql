SELECT topic, record_partition, record_offset, record_key, record_value, record_ts
FROM (@changes)
WHERE record_key IS NOT NULL
QUALIFY record_offset = max(record_offset) OVER (PARTITION BY topic, record_partition, record_key)
    AND record_value IS NOT NULL
