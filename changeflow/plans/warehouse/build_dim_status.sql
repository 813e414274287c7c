SELECT status_key, status_name,
       (SELECT count(*) FROM lake_orders WHERE status = status_name) AS lake_rows
FROM unnest([@statuses]) WITH ORDINALITY AS listed (status_name, status_key)
