WITH RECURSIVE results AS (
    SELECT *, player_name = winner_name AS won, dense_rank() OVER (ORDER BY month_start) AS month_no
    FROM (SELECT CAST(date_trunc('month', match_date) AS DATE) AS month_start, winner_name,
                 unnest([player1_name, player2_name]) AS player_name,
                 unnest([player2_name, player1_name]) AS opponent
          FROM $match_summaries)),
ratings(month_no, player_name, rating) AS (
    SELECT DISTINCT CAST(0 AS BIGINT), player_name, CAST(1500 AS DOUBLE) FROM results
    UNION ALL
    SELECT own.month_no + 1, own.player_name,
           own.rating + least(32, 700 / count(*))
               * coalesce(sum(if(won, 1, 0) - 1 / (1 + pow(10, (other.rating - own.rating) / 400))), 0)
    FROM ratings own
    LEFT JOIN results r ON r.player_name = own.player_name AND r.month_no = own.month_no + 1
    LEFT JOIN ratings other ON other.player_name = r.opponent
    WHERE own.month_no < (SELECT max(month_no) FROM results)
    GROUP BY own.month_no, own.player_name, own.rating)
SELECT player_name, month_start, count(*) AS matches, count(*) FILTER (won) AS wins, rating
FROM results JOIN ratings USING (month_no, player_name)
GROUP BY player_name, month_start, rating
