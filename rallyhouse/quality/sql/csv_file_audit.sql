WITH judged AS (
    SELECT *, line_no <> 1 AND trim(line_text, ' ') <> '' AS is_data,
           list_transform(fields, lambda name: coalesce(lower(name), '')) AS found,
           string_split('match_id,pt,set1,set2,gm1,gm2,pts,gm#,tbset,svr,1st,2nd,notes,ptwinner', ',') AS expected
    FROM $line_fields)
SELECT file_name,
       coalesce(max(CASE WHEN found = expected THEN 'ok'
                         WHEN list_sort(found) = list_sort(expected) THEN 'reordered'
                         WHEN list_has_any(found, expected) THEN 'different' END) FILTER (line_no = 1),
                'missing') AS header_status,
       count(*) FILTER (line_no <> 1 AND NOT is_data) AS blank_lines,
       count(*) FILTER (is_data) AS data_lines,
       count(*) FILTER (is_data AND len(fields) < 14) AS short_lines,
       count(*) FILTER (is_data AND len(fields) > 14) AS long_lines,
       count(*) FILTER (is_data AND fields[1] = 'match_id') AS repeated_headers
FROM judged
GROUP BY file_name
