LEFT JOIN (SELECT full_date, min(date_key) AS date_key FROM dim_date GROUP BY ALL)
       ON full_date = CAST(created_at AS DATE)
LEFT JOIN (SELECT status_name, min(status_key) AS status_key FROM dim_order_status GROUP BY ALL)
       ON status_name = status
LEFT JOIN (SELECT method_name, min(payment_method_key) AS payment_method_key
           FROM dim_payment_method GROUP BY ALL)
       ON method_name = payment_method
