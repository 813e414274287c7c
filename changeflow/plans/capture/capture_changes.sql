SELECT coalesce(old.order_id, new.order_id) AS order_id,
       CASE WHEN old.order_id IS NULL THEN 'c'
            WHEN new.order_id IS NULL THEN 'd'
            ELSE 'u' END AS op,
       1749945600000 AS ts_ms,
       COLUMNS(old.* EXCLUDE (order_id)) AS "before_\0",
       COLUMNS(new.* EXCLUDE (order_id)) AS "after_\0"
FROM (FROM base_orders EXCEPT FROM source_orders) old
FULL JOIN (FROM source_orders EXCEPT FROM base_orders) new ON old.order_id = new.order_id
