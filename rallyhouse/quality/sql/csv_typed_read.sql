WITH records AS (
    SELECT *, list_transform(fields, lambda field:
               CASE WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN try_cast(field AS INT) END) AS numbers
    FROM $line_fields
    WHERE line_no <> 1 AND trim(line_text, ' ') <> '')
SELECT file_name, line_no, fields[1] AS match_id, numbers[2] AS pt, numbers[3] AS set1, numbers[4] AS set2,
       numbers[5] AS gm1, numbers[6] AS gm2, fields[7] AS pts, numbers[8] AS gm_no, fields[9] AS tbset,
       numbers[10] AS svr, fields[11] AS first_srv, fields[12] AS second_srv, fields[13] AS notes,
       numbers[14] AS pt_winner,
       len(fields) <> 14 OR len(list_filter([2, 3, 4, 5, 6, 8, 10, 14],
           lambda i: fields[i] IS NOT NULL AND numbers[i] IS NULL)) > 0 AS malformed
FROM records
