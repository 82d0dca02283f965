SELECT player_id, max(nth) AS appearances, max(tourney_date) AS last_date,
       arg_max_null(COLUMNS('^(player_(name|hand|ht|ioc|age|rank|rank_points))$'), nth) AS '\1',
       avg(COLUMNS('^([po]_.*|opponent_rank_points|minutes)$')) AS '\1_mean_last5',
       sum(COLUMNS('^(minutes|results)$'))::DOUBLE AS '\1_sum_last5'
FROM last_five GROUP BY player_id
