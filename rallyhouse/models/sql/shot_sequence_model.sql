WITH strokes AS (
    SELECT *, letters[n] AS stroke, right(left(letters, n - 1), 2) AS context
    FROM (SELECT *, unnest(range(1, length(letters) + 1)) AS n FROM $grouped_points)),
seen AS (SELECT context, stroke, count(*) AS times FROM strokes WHERE year < 2025 GROUP BY ALL),
contexts AS (SELECT context, sum(times) AS total FROM seen GROUP BY ALL)
SELECT match_date, tournament, round_code, player1_name, player2_name, count(*) AS strokes,
       avg(-log2((coalesce(times, 0) + 1) / (coalesce(total, 0) + 18))) AS mean_bits
FROM strokes LEFT JOIN seen USING (context, stroke) LEFT JOIN contexts USING (context)
WHERE year >= 2025
GROUP BY ALL
