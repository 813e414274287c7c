SELECT * REPLACE (make_timestamp(epoch_us(record_ts)) AS record_ts)
FROM topic_records
WHERE record_value IS NOT NULL
