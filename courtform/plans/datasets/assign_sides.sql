SELECT row_id, tourney_id, tourney_date, match_num, player_1, player_2, winner FROM sides
