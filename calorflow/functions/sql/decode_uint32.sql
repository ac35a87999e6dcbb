SELECT site, ts_utc, stream, quantity, CAST(w0 + w1 * 65536 AS BIGINT) AS value FROM register_frames
