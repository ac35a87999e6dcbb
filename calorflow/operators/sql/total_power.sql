-- uses: _dense_series
SELECT site, minute,
       CASE WHEN count(value) FILTER (WHERE signal IN ('Eastron01 Total Power', 'Eastron02 Total Power')) > 0
            THEN sum(value) FILTER (WHERE signal IN ('Eastron01 Total Power', 'Eastron02 Total Power')) END AS power_w
FROM minutes
GROUP BY site, minute
