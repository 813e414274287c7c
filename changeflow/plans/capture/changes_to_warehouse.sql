WITH images AS (
    SELECT 1 AS delivery, image FROM base_orders image
    UNION ALL
    SELECT 2, if(op = 'd', before_row, after_row)
    FROM change_envelopes
    WHERE source_db = 'ecommerce' AND source_table = 'orders' AND op IN ('r', 'c', 'u', 'd')
), landed AS (
    SELECT * REPLACE (epoch_ms(created_at) AS created_at)
    FROM (SELECT delivery, @wire_columns FROM images)
), first_load AS (
    SELECT * FROM landed WHERE delivery = 1
), second_load AS (
    SELECT * FROM landed
    WHERE (SELECT max(created_at) FROM first_load) IS NULL
       OR created_at > (SELECT max(created_at) FROM first_load)
)
SELECT @fact_columns
FROM (FROM first_load UNION ALL FROM second_load) @every_matching_key
