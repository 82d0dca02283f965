SELECT *
FROM (
    SELECT player_id, count(*) FILTER (results = 1) AS wins, count(*) FILTER (results = 0) AS losses,
           max(tourney_date) AS last_date
    FROM views GROUP BY ALL
) JOIN (
    SELECT player_id, sum(results)::DOUBLE AS results_sum_last5, avg(minutes) AS minutes_mean_last5,
           sum(minutes) AS minutes_sum_last5, avg(p_ace) AS p_ace_mean_last5,
           avg(opponent_rank_points) AS opponent_rank_points_mean_last5
    FROM last_five GROUP BY ALL
) USING (player_id)
