SELECT tourney_level, winner_name AS player_name, count(*) AS titles,
       (row_number() OVER (PARTITION BY tourney_level ORDER BY count(*) DESC, winner_name))::INT AS place
FROM tour_matches WHERE round = 'F' AND tourney_level IN ('G', 'M') AND winner_name IS NOT NULL
GROUP BY tourney_level, winner_name
