-- uses: _logger_lines
SELECT site,
       (to_timestamp(floor((epoch(ts_utc) + 7) / 15) * 15) AT TIME ZONE 'UTC') AS ts_utc,
       signal,
       arg_max(value, struct_pack(r := received_at, f := file_name, l := line_no)) FILTER (WHERE value IS NOT NULL) AS value
FROM readings
GROUP BY ALL
