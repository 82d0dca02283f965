SELECT circuit_id, ranking_date, rank, player, points, player_name FROM lists LEFT JOIN id_names ON player = player_id
