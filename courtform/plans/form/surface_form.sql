SELECT row_id, results, player_id, surface, count(*) OVER earlier AS surface_matches,
       count(*) FILTER (results = 1) OVER earlier AS surface_wins, avg(results) OVER earlier AS surface_win_ratio,
       sum(results::DOUBLE) OVER recent AS results_sum_last5, avg(p_ace) OVER recent AS p_ace_mean_last5
FROM careers WHERE surface IS NOT NULL
WINDOW earlier AS (PARTITION BY player_id, surface ORDER BY nth ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       recent AS (PARTITION BY player_id, surface ORDER BY nth ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
UNION ALL BY NAME
SELECT row_id, results, player_id FROM careers WHERE surface IS NULL
