WITH matches AS (SELECT *, CAST(year(match_date) AS INT) AS year FROM $match_summaries),
fields AS (
    SELECT year, tournament, count(DISTINCT name) AS players
    FROM (SELECT year, tournament, unnest([player1_name, player2_name]) AS name FROM matches)
    GROUP BY ALL)
SELECT year, tournament, min(match_date) AS first_date, max(match_date) AS last_date, players,
       count(*) AS matches, CAST(sum(player1_points + player2_points) AS BIGINT) AS points,
       CASE WHEN count(DISTINCT winner_name) FILTER (round_code = 'F') = 1
            THEN max(winner_name) FILTER (round_code = 'F') END AS champion
FROM matches JOIN fields USING (year, tournament)
GROUP BY year, tournament, players
