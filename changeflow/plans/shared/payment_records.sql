-- The records of the payments topic, decoded.
SELECT *,
       try_cast(regexp_extract(body ->> 'payment_id', '^-?[0-9]+$') AS BIGINT) AS payment_id,
       try_cast(regexp_extract(body ->> 'order_id', '^-?[0-9]+$') AS BIGINT) AS order_id,
       try_cast(body ->> 'amount' AS DOUBLE) AS amount,
       body ->> 'outcome' AS outcome,
       try(epoch_ms(try_cast(body ->> 'paid_at' AS BIGINT))) AS paid_at
FROM (@changes)
WHERE topic = 'ecommerce.ecommerce.payments'
