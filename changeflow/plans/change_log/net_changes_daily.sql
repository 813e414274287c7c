WITH days AS (
    SELECT CAST(epoch_ms(ts_ms) AS DATE) AS change_date, order_id, count(*) AS event_count,
           arg_min(op, log_seq) <> 'c' AS existed, arg_max(op, log_seq) <> 'd' AS remains,
           arg_min(old, log_seq) AS old, arg_max(new, log_seq) AS new
    FROM (@order_events)
    WHERE op <> 'r'
    GROUP BY change_date, order_id
), net AS (
    SELECT *,
           CASE WHEN remains AND NOT existed THEN 'c'
                WHEN existed AND NOT remains THEN 'd'
                WHEN existed AND old IS DISTINCT FROM new THEN 'u' END AS net_op,
           if(remains, new, old) AS image
    FROM days
)
SELECT change_date, order_id, net_op, event_count, image.* EXCLUDE (order_id)
FROM net
WHERE net_op IS NOT NULL
