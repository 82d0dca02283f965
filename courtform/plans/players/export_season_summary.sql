SELECT player_name, tourney_year, sum(results)::INT AS wins, sum(1 - results)::INT AS losses,
       min(tourney_date) AS first_date, min(player_rank)::INT AS best_rank,
       round_even(sum(results) / count(*) * 100, 0) / 100 AS win_percentage,
       round_even(sum(minutes) / count(minutes) * 100, 0) / 100 AS mean_minutes,
       round_even(sum(p_ace) / count(p_ace) * 100, 0) / 100 AS ace_mean
FROM views WHERE player_name IS NOT NULL GROUP BY ALL
