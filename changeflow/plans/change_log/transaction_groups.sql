WITH RECURSIVE touches AS (
    SELECT DISTINCT txn_id, order_id FROM (@order_events) WHERE op <> 'r' AND txn_id IS NOT NULL
), spokes AS (
    SELECT txn_id, min(txn_id) OVER (PARTITION BY order_id) AS other FROM touches
), links AS (
    SELECT txn_id, other FROM spokes UNION SELECT other, txn_id FROM spokes
), reached (txn_id, group_id) AS (
    SELECT txn_id, txn_id FROM links GROUP BY txn_id HAVING min(other) >= txn_id
    UNION
    SELECT other, group_id FROM reached JOIN links USING (txn_id) WHERE other > group_id
), members AS (
    SELECT txn_id, min(group_id) AS group_id FROM reached GROUP BY txn_id
), sizes AS (
    SELECT group_id,
           count(DISTINCT txn_id) AS group_transactions,
           count(DISTINCT order_id) AS group_orders
    FROM members JOIN touches USING (txn_id)
    GROUP BY group_id
)
SELECT * FROM members JOIN sizes USING (group_id)
