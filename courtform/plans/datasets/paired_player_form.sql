SELECT row_id, tourney_id, tourney_date, match_num, player_1, player_2, winner, COLUMNS('_last5(_p2)?$')
FROM labelled
