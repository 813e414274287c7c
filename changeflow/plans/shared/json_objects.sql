-- Every record, with its value as `body` if that is one UTF-8 JSON object.
SELECT * EXCLUDE (text),
       CASE WHEN json_valid(text) THEN if(json_type(text) = 'OBJECT', text, NULL) END AS body
FROM (SELECT *, try(decode(record_value)) AS text FROM topic_records)
