-- Each catalogue line with its problem: 'short', 'coordinates' or NULL when valid.
SELECT line,
       CASE WHEN coalesce(length(line), 0) < 30 THEN 'short'
            WHEN NOT (regexp_full_match(trim(substring(line, 13, 8)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                      AND regexp_full_match(trim(substring(line, 22, 9)), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
                 THEN 'coordinates' END AS reason
FROM station_text
