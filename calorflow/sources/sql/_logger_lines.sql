-- Shared steps of the logger reference queries: one row per line of every landed file,
-- with the file's header arrays, log date and the parsed triples of D; lines.
WITH files AS (
    SELECT site, file_name, received_at, body,
           (file_name LIKE '%.txt' AND NOT contains(file_name, '-test') AND NOT contains(file_name, '-config')) AS accepted
    FROM logger_files
),
split AS (
    SELECT *, list_transform(
               string_split(regexp_replace(replace(body, chr(13) || chr(10), chr(10)), chr(13) || '$', ''), chr(10)),
               lambda x: regexp_replace(x, ';$', '')) AS raw_lines
    FROM files
),
lined AS (
    SELECT *, CASE WHEN len(raw_lines) > 0 AND raw_lines[len(raw_lines)] = '' THEN raw_lines[1:len(raw_lines) - 1] ELSE raw_lines END AS lines
    FROM split
),
headed AS (
    SELECT *,
           string_split(lines[1], ';')[2:] AS hdr_no,
           string_split(lines[2], ';')[2:] AS hdr_name,
           string_split(lines[3], ';')[2:] AS hdr_unit,
           string_split(lines[4], ';')[2:] AS hdr_tag,
           list_filter(lines[5:], lambda x: starts_with(x, 'D;')) AS data
    FROM lined
),
dated AS (
    SELECT *, CAST(CASE WHEN regexp_full_match(split_part(data[1], ';', 2), '[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                        THEN try_strptime(split_part(data[1], ';', 2), '%y/%m/%d %H:%M:%S') END AS DATE) AS log_date
    FROM headed
),
all_lines AS (
    SELECT site, file_name, received_at, log_date, hdr_no, hdr_name, hdr_unit, hdr_tag,
           unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM dated WHERE accepted
),
parsed AS (
    SELECT *,
           len(string_split(line, ';')) - 2 AS n_fields,
           CASE WHEN regexp_full_match(split_part(line, ';', 2), '[0-9]{2}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(split_part(line, ';', 2), '%y/%m/%d %H:%M:%S') END AS ts_utc,
           regexp_extract(line, '^D;[^;]*;(.*)$', 1) AS rest
    FROM all_lines
    WHERE line_no > 4 AND starts_with(line, 'D;')
),
tripled AS (
    SELECT *,
           regexp_extract_all(rest, '([^;]*);([^;]*);([^;]*)(?:;|$)', 1) AS nos,
           regexp_extract_all(rest, '([^;]*);([^;]*);([^;]*)(?:;|$)', 2) AS vals,
           regexp_extract_all(rest, '([^;]*);([^;]*);([^;]*)(?:;|$)', 3) AS sts
    FROM parsed
),
checked_lines AS (
    SELECT *,
           CASE WHEN n_fields <= 0 THEN 'no_triples'
                WHEN n_fields % 3 <> 0 THEN 'incomplete_triple'
                WHEN ts_utc IS NULL THEN 'bad_time'
                WHEN len(list_filter(nos, lambda x: NOT list_contains(hdr_no, x))) > 0 THEN 'unknown_signal'
                WHEN NOT regexp_full_match(rest, '[^;]*;(?:[-+]?[0-9]+(?:\.[0-9]+)?|T-Mobile  NL|LTE CAT M1|False|);[^;]*(?:;[^;]*;(?:[-+]?[0-9]+(?:\.[0-9]+)?|T-Mobile  NL|LTE CAT M1|False|);[^;]*)*')
                     THEN 'bad_token'
           END AS reason
    FROM tripled
),
kept_triples AS (
    SELECT site, file_name, received_at, log_date, line_no, ts_utc, hdr_no, hdr_name, hdr_unit, hdr_tag, nos,
           unnest(nos) AS no, unnest(vals) AS val, unnest(sts) AS st, generate_subscripts(nos, 1) AS tpos
    FROM checked_lines WHERE reason IS NULL
),
readings AS (
    SELECT site, file_name, received_at, line_no, log_date, ts_utc,
           TRY_CAST(no AS INTEGER) AS signal_no,
           hdr_name[list_position(hdr_no, no)] AS signal,
           hdr_unit[list_position(hdr_no, no)] AS unit,
           hdr_tag[list_position(hdr_no, no)] AS tag,
           CASE WHEN regexp_full_match(val, '[-+]?[0-9]+(\.[0-9]+)?') THEN CAST(val AS DOUBLE) END AS value,
           CASE WHEN regexp_full_match(st, '[-+]?[0-9]+') THEN TRY_CAST(st AS INTEGER) END AS status
    FROM kept_triples
    WHERE tpos = len(nos) - list_position(list_reverse(nos), no) + 1
)
