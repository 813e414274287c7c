WITH RECURSIVE moves AS (
    SELECT log_seq, old_order_id, order_id AS new_order_id
    FROM (@order_events)
    WHERE op = 'c' AND old_order_id IS NOT NULL
), links AS (
    SELECT move.*, later.log_seq AS successor
    FROM moves move
    ASOF LEFT JOIN moves later
        ON later.old_order_id = move.new_order_id AND move.log_seq < later.log_seq
), walks AS (
    SELECT *, new_order_id AS final_order_id, 1::BIGINT AS hops FROM links
    UNION ALL
    SELECT walks.log_seq, walks.old_order_id, walks.new_order_id,
           links.successor, links.new_order_id, hops + 1
    FROM walks JOIN links ON links.log_seq = walks.successor
)
SELECT * EXCLUDE (successor) FROM walks WHERE successor IS NULL
