WITH prices AS (
    SELECT product_id, CAST(created_at AS DATE) AS day, price, count(*) AS orders
    FROM source_orders
    WHERE created_at IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT product_id, day,
           first(price ORDER BY orders DESC, price DESC) AS price, sum(orders) AS orders
    FROM prices
    GROUP BY product_id, day
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY day)
              - row_number() OVER (PARTITION BY product_id, price ORDER BY day) AS run
    FROM days
)
SELECT product_id AS product_key,
       min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY product_id ORDER BY min(day)) AS valid_to,
       price,
       CAST(sum(orders) AS BIGINT) AS order_count
FROM runs
GROUP BY product_id, price, run
