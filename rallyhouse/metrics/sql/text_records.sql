-- The archived records as text, each column found by its own file's header.
WITH split_lines AS $line_fields,
headers AS (
    SELECT file_name, list_transform(fields, lambda name: lower(name)) AS header
    FROM split_lines WHERE line_no = 1)
SELECT fields[list_position(header, 'match_id')] AS match_id,
       fields[list_position(header, '1st')] AS first_srv,
       fields[list_position(header, '2nd')] AS second_srv,
       ltrim(trim(fields[list_position(header, 'ptwinner')], ' '), '0') = '1' AS player1_won
FROM split_lines JOIN headers USING (file_name)
WHERE line_no <> 1
