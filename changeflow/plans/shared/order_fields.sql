-- The ten order columns, read from the JSON object `body`.
try_cast(regexp_extract(body ->> 'order_id', '^-?[0-9]+$') AS BIGINT) AS order_id,
try_cast(regexp_extract(body ->> 'user_id', '^-?[0-9]+$') AS INTEGER) AS user_id,
try_cast(regexp_extract(body ->> 'product_id', '^-?[0-9]+$') AS INTEGER) AS product_id,
try_cast(regexp_extract(body ->> 'quantity', '^-?[0-9]+$') AS INTEGER) AS quantity,
try_cast(body ->> 'price' AS DOUBLE) AS price,
try_cast(body ->> 'total_amount' AS DOUBLE) AS total_amount,
body ->> 'status' AS status,
body ->> 'payment_method' AS payment_method,
CASE WHEN try_cast(regexp_extract(body ->> 'created_at', '^-?[0-9]+$') AS BIGINT)
          BETWEEN -62135596800000 AND 253402300799999
     THEN epoch_ms(try_cast(body ->> 'created_at' AS BIGINT)) END AS created_at,
CASE WHEN try_cast(regexp_extract(body ->> 'updated_at', '^-?[0-9]+$') AS BIGINT)
          BETWEEN -62135596800000 AND 253402300799999
     THEN epoch_ms(try_cast(body ->> 'updated_at' AS BIGINT)) END AS updated_at
