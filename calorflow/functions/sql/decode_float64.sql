-- IEEE-754 double of four 16-bit words (w3 most significant), half-even to 3 decimals.
WITH bits AS (
    SELECT site, ts_utc, stream, quantity, w0, w1, w2, w3,
           (CAST(w3 AS UBIGINT) << 48) | (CAST(w2 AS UBIGINT) << 32) | (CAST(w1 AS UBIGINT) << 16) | CAST(w0 AS UBIGINT) AS b
    FROM register_frames
),
parts AS (
    SELECT *, CASE WHEN (b >> 63) = 1 THEN -1.0 ELSE 1.0 END AS sgn, CAST((b >> 52) & 2047 AS INTEGER) AS e,
           CAST(b & 4503599627370495 AS DOUBLE) AS m
    FROM bits
),
val AS (
    SELECT *, CASE WHEN e = 2047 THEN NULL
                   WHEN e = 0 THEN sgn * m * pow(2.0, -1022) / 4503599627370496.0
                   ELSE sgn * (1.0 + m / 4503599627370496.0) * pow(2.0, e - 1023) END AS x
    FROM parts
)
SELECT site, ts_utc, stream, quantity,
       CASE WHEN w0 IS NULL OR w1 IS NULL OR w2 IS NULL OR w3 IS NULL THEN NULL
            WHEN abs(x) < 1e15 THEN round_even(x * 1000.0, 0) / 1000.0 ELSE x END AS value
FROM val
