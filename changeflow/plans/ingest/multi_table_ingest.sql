WITH orders AS (
    SELECT @order_columns FROM (@order_records)
), payments AS (
    SELECT payment_id, order_id, amount, outcome, paid_at FROM (@payment_records)
), order_notes AS (
    SELECT try_cast(regexp_extract(body ->> 'note_id', '^-?[0-9]+$') AS BIGINT) AS note_id,
           try_cast(regexp_extract(body ->> 'order_id', '^-?[0-9]+$') AS BIGINT) AS order_id,
           body ->> 'body' AS body
    FROM (@json_objects)
    WHERE topic = 'ecommerce.ecommerce.order_notes'
), counted AS (
    SELECT 'orders' AS table_name, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM orders)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payments', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM payments)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_notes', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM order_notes)
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       counts[1] AS row_count, counts[2] AS filled_count, counts[3] AS distinct_count
FROM counted
