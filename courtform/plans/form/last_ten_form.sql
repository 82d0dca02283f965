WITH days AS (
    SELECT player_id, tourney_date, min(nth) AS first_nth, min(player_age) AS age, min(player_rank) AS rank,
           max(player_rank_points) AS rank_points
    FROM careers GROUP BY ALL
)
SELECT days.player_id, days.tourney_date, age, rank, rank_points,
       coalesce(sum(results), 0)::INT AS wins_last10, coalesce(sum(1 - results), 0)::INT AS losses_last10,
       coalesce(sum(if(results = 1, winner_sets, loser_sets)), 0)::INT AS sets_won_last10,
       coalesce(sum(if(results = 1, loser_sets, winner_sets)), 0)::INT AS sets_lost_last10,
       avg(minutes) AS minutes_mean_last10, avg(COLUMNS('^p_(.*)')) AS '\1_mean_last10'
FROM (SELECT *, first_nth - unnest(range(1, 11)) AS nth FROM days) days
LEFT JOIN (FROM careers JOIN set_counts USING (row_id)) USING (player_id, nth)
GROUP BY 1, 2, 3, 4, 5
