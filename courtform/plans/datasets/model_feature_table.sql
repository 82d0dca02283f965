SELECT row_id, winner, match_num, player_1, player_2,
       COLUMNS('^(draw_size|tourney_year|best_of|minutes.*|opponent_rank_points_mean_last5)(_p2|_t)?$'),
       COLUMNS('^(player|opponent)_(seed|ht|age|rank|rank_points)(_p2)?$')
FROM labelled
