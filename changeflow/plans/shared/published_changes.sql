-- The records of the included tables' changes.
SELECT log_seq,
       concat_ws('.', 'ecommerce', source_db, source_table) AS topic,
       * EXCLUDE (log_seq, source_db, source_table)
FROM (@flat_changes)
WHERE regexp_full_match(source_db, 'ecommerce')
  AND regexp_full_match(source_db || '.' || source_table, 'ecommerce.*')
