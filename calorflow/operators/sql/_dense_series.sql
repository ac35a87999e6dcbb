-- uses: _logger_lines
-- Continues the logger steps: 15 s slots, the dense grid per site and the minute rollup.
, snapped AS (
    SELECT site, (to_timestamp(floor((epoch(ts_utc) + 7) / 15) * 15) AT TIME ZONE 'UTC') AS ts_utc, signal,
           arg_max(value, struct_pack(r := received_at, f := file_name, l := line_no)) FILTER (WHERE value IS NOT NULL) AS value
    FROM readings
    GROUP BY ALL
),
spans AS (SELECT site, min(ts_utc) AS t0, max(ts_utc) AS t1 FROM snapped GROUP BY site),
site_signals AS (SELECT DISTINCT site, signal FROM snapped),
grid AS (SELECT site, unnest(generate_series(t0, t1, INTERVAL 15 SECOND)) AS ts_utc FROM spans),
dense AS (
    SELECT g.site, s.signal, g.ts_utc, v.value, v.ts_utc IS NOT NULL AS present
    FROM grid g
    JOIN site_signals s ON s.site = g.site
    LEFT JOIN snapped v ON v.site = g.site AND v.signal = s.signal AND v.ts_utc = g.ts_utc
),
minutes AS (
    SELECT site, signal, date_trunc('minute', ts_utc) AS minute,
           CASE WHEN signal = 'Itron Gas volume 1' OR ends_with(signal, 'FlowTotal')
                THEN arg_min(value, ts_utc) FILTER (WHERE value IS NOT NULL)
                ELSE (CAST(sum(CAST(value AS DECIMAL(38,10))) AS DOUBLE) / CAST(count(value) AS DOUBLE)) END AS value
    FROM dense
    GROUP BY site, signal, date_trunc('minute', ts_utc)
)
