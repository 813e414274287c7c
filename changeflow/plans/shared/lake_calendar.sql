-- Every day from the lake's first order to its last.
SELECT CAST(strftime(day, '%Y%m%d') AS BIGINT) AS date_key, CAST(day AS DATE) AS full_date
FROM (
    SELECT unnest(generate_series(min(created_at)::DATE, max(created_at)::DATE, INTERVAL 1 DAY))
           AS day
    FROM (@lake)
)
