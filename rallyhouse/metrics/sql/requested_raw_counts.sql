WITH points AS $text_records
SELECT request_id, count(match_id) FILTER (
    CASE WHEN is_second_serve THEN if(rally_pattern = '@', second_serve_error, second_serve)
         WHEN coalesce(rally_pattern, '') = '' THEN true
         WHEN rally_pattern = 'COMPLEX_VOLLEY' AND contains(query_type, 'Q4')
             THEN if(query_type = 'Q4_NUM', sv_volley, sv_attempt)
         WHEN rally_pattern = 'COMPLEX_APPROACH' AND contains(query_type, 'Q6')
             THEN approach AND (player1_won OR NOT contains(query_type, 'Q6_NUM'))
         ELSE contains(first_srv, rally_pattern) END) AS points
FROM metric_requests
LEFT JOIN $tagged_points AS p ON match_id[1:4] = printf('%04d', target_year)
GROUP BY request_id
