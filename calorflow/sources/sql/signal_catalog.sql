-- uses: _logger_lines
SELECT site, file_name, CAST(generate_subscripts(hdr_no, 1) AS INTEGER) AS position, TRY_CAST(unnest(hdr_no) AS INTEGER) AS signal_no,
       unnest(hdr_name) AS signal, unnest(hdr_unit) AS unit, unnest(hdr_tag) AS tag
FROM dated WHERE accepted
