WITH stays AS (
    SELECT op, order_id, old.status AS from_status, new.status AS to_status,
           (ts_ms - lag(ts_ms) OVER (PARTITION BY order_id ORDER BY log_seq)) / 1000 AS stay
    FROM (@order_events)
    WHERE op = 'c' OR (op = 'u' AND old.status IS DISTINCT FROM new.status)
)
SELECT from_status, to_status,
       count(*) AS transition_count,
       count(DISTINCT order_id) AS order_count,
       count(stay) AS timed_count,
       avg(stay) AS mean_stay_seconds,
       median(stay) AS median_stay_seconds
FROM stays
WHERE op = 'u'
GROUP BY from_status, to_status
