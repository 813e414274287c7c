SELECT log_seq, order_id, new.status AS status,
       epoch_ms(ts_ms) + INTERVAL 72 HOUR AS alert_at,
       epoch_ms(lead(ts_ms) OVER (PARTITION BY order_id ORDER BY log_seq)) AS resolved_at
FROM (@order_events)
WHERE op <> 'r'
QUALIFY op <> 'd' AND status IN ('pending', 'processing', 'shipped')
    AND coalesce(resolved_at, epoch_ms(max(ts_ms) OVER ())) > alert_at
