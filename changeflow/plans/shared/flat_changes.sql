-- Every change with the fields of its record.
SELECT log_seq, source_db, source_table,
       '{"order_id":' || key || '}' AS record_key,
       to_json(struct_pack(@order_columns, __op, __ts_ms, __deleted))::VARCHAR AS record_value,
       @order_columns, __op, __ts_ms, __deleted
FROM (
    SELECT log_seq, source_db, source_table, envelope.order_id AS key, @wire_columns,
           op AS __op, ts_ms AS __ts_ms, if(op = 'd', 'true', 'false') AS __deleted
    FROM (SELECT *, if(op = 'd', before_row, after_row) AS image FROM change_envelopes) envelope
    WHERE op IN ('r', 'c', 'u', 'd')
)
