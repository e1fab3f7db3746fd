-- The rows of the enclosing statement's `points` table with the test of each counter.
SELECT *,
       contains(first_srv, '*') AS ace,
       first_srv[2] = '+' OR second_srv[2] = '+' AS sv_attempt,
       (first_srv[2] = '+' AND regexp_matches(first_srv, '[vzopjk]'))
           OR (second_srv[2] = '+' AND regexp_matches(second_srv, '[vzopjk]')) AS sv_volley,
       second_srv IS NOT NULL AS second_serve,
       contains(second_srv, '@') AS second_serve_error,
       contains(first_srv, '+') AS approach
FROM points
