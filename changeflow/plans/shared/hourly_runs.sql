-- Every hourly load while the orders topic lands, with the mark that it finds: the newest order
-- that the load before it could see.
WITH landed AS (
    SELECT record_ts, created_at FROM (@order_records)
), hours AS (
    SELECT unnest(generate_series(date_trunc('hour', min(record_ts)), max(record_ts),
                                  INTERVAL 1 HOUR)) + INTERVAL 1 HOUR AS run_at
    FROM landed
)
SELECT run_at, greatest(
    (@mark),
    (SELECT max(created_at) FROM landed WHERE record_ts < run_at - INTERVAL 1 HOUR)
) AS mark
FROM hours
