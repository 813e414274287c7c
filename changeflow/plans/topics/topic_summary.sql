SELECT topic, record_partition,
       count(*) AS record_count,
       count(*) - count(record_value) AS tombstone_count,
       min(record_offset) AS first_offset,
       max(record_offset) AS last_offset,
       CAST(coalesce(sum(octet_length(record_value)), 0) AS BIGINT) AS value_bytes
FROM topic_records
GROUP BY topic, record_partition
