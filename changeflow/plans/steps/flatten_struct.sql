SELECT log_seq, COLUMNS(old.*) AS "before_\0", COLUMNS(new.*) AS "after_\0"
FROM change_envelopes,
     LATERAL (SELECT unnest(before_row)) old,
     LATERAL (SELECT unnest(after_row)) new
