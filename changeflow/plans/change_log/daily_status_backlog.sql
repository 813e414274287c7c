WITH moments AS (
    SELECT unnest(generate_series(epoch_ms(min(ts_ms))::DATE + 1, epoch_ms(max(ts_ms))::DATE + 1,
                                  INTERVAL 1 DAY)) AS as_of
    FROM (@order_events)
)
SELECT CAST(as_of AS DATE) - 1 AS snapshot_date, status,
       count(*) AS order_count,
       coalesce(sum(total_amount), 0) AS amount
FROM (@orders_at_moments)
GROUP BY snapshot_date, status
