WITH landed AS (
    SELECT run_at, mark, order_id, coalesce(mark IS NULL OR created_at > mark, false) AS loaded
    FROM (@hourly_runs)
    JOIN (@order_records) ON run_at = date_trunc('hour', record_ts) + INTERVAL 1 HOUR
), lost AS (
    SELECT min(run_at) AS first_run_at
    FROM landed ANTI JOIN fact_orders USING (order_id)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
    HAVING NOT bool_or(loaded)
)
SELECT run_at, mark,
       count(*) AS landed_rows,
       count(*) FILTER (loaded) AS loaded_rows,
       (SELECT count(*) FROM lost WHERE first_run_at = run_at) AS lost_orders
FROM landed
GROUP BY run_at, mark
