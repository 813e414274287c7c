SELECT run_at, @fact_columns
FROM (@hourly_runs)
JOIN (@order_records) ON record_ts < run_at AND (mark IS NULL OR created_at > mark)
@every_matching_key
