-- uses: _logger_lines
SELECT site, signal, CAST(count(DISTINCT struct_pack(n := signal_no, u := unit, t := tag)) AS INTEGER) AS variants,
       list_sort(list_distinct(list(unit))) AS units
FROM (SELECT site, TRY_CAST(unnest(hdr_no) AS INTEGER) AS signal_no, unnest(hdr_name) AS signal, unnest(hdr_unit) AS unit, unnest(hdr_tag) AS tag
      FROM dated WHERE accepted)
GROUP BY site, signal
HAVING count(DISTINCT struct_pack(n := signal_no, u := unit, t := tag)) > 1
