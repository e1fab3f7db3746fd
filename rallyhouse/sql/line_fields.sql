-- Each archived line with its unquoted fields, empty ones as null. Headers lose a byte-order mark.
SELECT *, list_transform(
    regexp_extract_all(
        CASE WHEN line_no = 1 THEN regexp_replace(line_text, '^\x{FEFF}', '') ELSE line_text END || ',',
        '("(?:\\.|[^"\\])*"|[^,]*),', 1),
    lambda field: nullif(
        CASE WHEN field LIKE '"%"' THEN regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g') ELSE field END, '')
    ) AS fields
FROM point_lines
