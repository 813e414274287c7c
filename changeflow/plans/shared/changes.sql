-- Every record with its JSON object and what that says of the change.
SELECT * REPLACE (make_timestamp(epoch_us(record_ts)) AS record_ts),
       body ->> '__op' AS op,
       try_cast(regexp_extract(body ->> '__ts_ms', '^-?[0-9]+$') AS BIGINT) AS change_ms,
       CASE body ->> '__deleted' WHEN 'true' THEN true WHEN 'false' THEN false END AS deleted
FROM (@json_objects)
