-- The lake rows that an incremental load takes.
SELECT * FROM (@lake) WHERE (@mark) IS NULL OR created_at > (@mark)
