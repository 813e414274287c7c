SELECT request_id, quantity, price, CAST(total_amount AS DECIMAL(27, 2)) AS total_amount
FROM (@checked_inserts)
