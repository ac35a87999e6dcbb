SELECT site, ts_utc, stream, quantity,
       CASE WHEN logged_value > 0 THEN CAST(trunc(logged_value * 100) AS BIGINT) >> 16 END AS low_word
FROM register_frames
