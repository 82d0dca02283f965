SELECT player_name, count(*) FILTER (player_ht IS NULL AND results = 1) AS missing_as_winner,
       count(*) FILTER (player_ht IS NULL AND results = 0) AS missing_as_loser,
       list_sort(list_distinct(list(player_ht))) AS known_heights, count(player_ht) > 0 AS recoverable
FROM views WHERE player_name IS NOT NULL GROUP BY player_name HAVING count(player_ht) < count(*)
