-- The order columns of the struct `image`, as records carry them.
image.order_id AS order_id, image.user_id AS user_id, image.product_id AS product_id,
image.quantity AS quantity, CAST(image.price AS DOUBLE) AS price,
CAST(image.total_amount AS DOUBLE) AS total_amount, image.status AS status,
image.payment_method AS payment_method,
epoch_ms(date_trunc('millisecond', image.created_at)) AS created_at,
epoch_ms(date_trunc('millisecond', image.updated_at)) AS updated_at
