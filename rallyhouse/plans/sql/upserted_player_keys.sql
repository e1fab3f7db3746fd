-- The player dimension after the delivery, without its ids.
SELECT player_name, sha256(player_name) AS player_key, bool_and(delivered) AS is_new
FROM (SELECT unnest([player1_name, player2_name]) AS player_name, false AS delivered FROM zone_points
      UNION ALL
      SELECT unnest([player1_name, player2_name]), true FROM $cleaned_delivery)
WHERE player_name IS NOT NULL
GROUP BY player_name
