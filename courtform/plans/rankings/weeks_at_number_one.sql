SELECT circuit_id, player_name, count(*) AS weeks,
       (row_number() OVER (PARTITION BY circuit_id ORDER BY count(*) DESC, player_name))::INT AS place
FROM lists JOIN id_names ON player = player_id WHERE rank = 1 AND player_name IS NOT NULL
GROUP BY circuit_id, player_name
