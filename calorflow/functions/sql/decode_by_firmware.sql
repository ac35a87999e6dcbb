-- Registers by firmware era: plain words up to 2024-09-03 09:41:00 UTC, bytes swapped within
-- each word after it, the logged value from 2025-06-23 on; half-even to 3 decimals.
WITH words AS (
    SELECT site, ts_utc, stream, quantity, logged_value,
           CASE WHEN ts_utc <= TIMESTAMPTZ '2024-09-03 09:41:00+00' THEN w0 ELSE ((w0 & 255) << 8) | ((w0 >> 8) & 255) END AS a0,
           CASE WHEN ts_utc <= TIMESTAMPTZ '2024-09-03 09:41:00+00' THEN w1 ELSE ((w1 & 255) << 8) | ((w1 >> 8) & 255) END AS a1,
           CASE WHEN ts_utc <= TIMESTAMPTZ '2024-09-03 09:41:00+00' THEN w2 ELSE ((w2 & 255) << 8) | ((w2 >> 8) & 255) END AS a2,
           CASE WHEN ts_utc <= TIMESTAMPTZ '2024-09-03 09:41:00+00' THEN w3 ELSE ((w3 & 255) << 8) | ((w3 >> 8) & 255) END AS a3
    FROM register_frames
),
bits AS (
    SELECT *, (CAST(a3 AS UBIGINT) << 48) | (CAST(a2 AS UBIGINT) << 32) | (CAST(a1 AS UBIGINT) << 16) | CAST(a0 AS UBIGINT) AS b
    FROM words
),
parts AS (
    SELECT *, CASE WHEN (b >> 63) = 1 THEN -1.0 ELSE 1.0 END AS sgn, CAST((b >> 52) & 2047 AS INTEGER) AS e,
           CAST(b & 4503599627370495 AS DOUBLE) AS m
    FROM bits
),
val AS (
    SELECT *, CASE WHEN ts_utc >= TIMESTAMPTZ '2025-06-23 00:00:00+00' THEN
                       CASE WHEN isfinite(logged_value) THEN logged_value END
                   WHEN a0 IS NULL OR a1 IS NULL OR a2 IS NULL OR a3 IS NULL OR e = 2047 THEN NULL
                   WHEN e = 0 THEN sgn * m * pow(2.0, -1022) / 4503599627370496.0
                   ELSE sgn * (1.0 + m / 4503599627370496.0) * pow(2.0, e - 1023) END AS x
    FROM parts
)
SELECT site, ts_utc, stream, quantity,
       CASE WHEN abs(x) < 1e15 THEN round_even(x * 1000.0, 0) / 1000.0 ELSE x END AS value
FROM val
