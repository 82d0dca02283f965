SELECT row_id, results, player_id,
       min(p_svpt) OVER (career ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS p_svpt_min_last2,
       sum(results::DOUBLE) OVER (career ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS results_sum_last3,
       avg(results) OVER (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS results_mean_last5,
       CASE WHEN count(minutes) OVER (career ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) >= 5
            THEN avg(minutes) OVER (career ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS minutes_mean_last10,
       CASE WHEN nth > 1 THEN avg(p_ace) OVER (career ROWS 4 PRECEDING) END AS p_ace_mean_last5,
       avg(p_df) OVER (career ROWS BETWEEN 6 PRECEDING AND 2 PRECEDING) AS p_df_mean_last5
FROM careers
WINDOW career AS (PARTITION BY player_id ORDER BY nth)
