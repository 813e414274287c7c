SELECT NOT EXISTS (@new_lake_rows) AS nothing_new
