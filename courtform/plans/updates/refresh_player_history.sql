WITH counted AS (
    FROM merged
    WHERE year(tourney_date) >= 1991 AND tourney_level IN ('G', 'F', 'M', 'A')
      AND NOT contains(coalesce(tourney_name, ''), 'Laver Cup')
)
SELECT tourney_id, tourney_date, match_num, results, player_id,
       avg(COLUMNS('^([po]_.*|opponent_rank_points|minutes)$')) OVER recent AS '\1_mean_last5',
       (sum(COLUMNS('^(minutes|results)$')) OVER recent)::DOUBLE AS '\1_sum_last5'
FROM (
    SELECT tourney_id, tourney_date, match_num, minutes, 1 AS results, winner_id AS player_id,
           loser_rank_points AS opponent_rank_points, COLUMNS('^w_(.*)') AS 'p_\1', COLUMNS('^l_(.*)') AS 'o_\1'
    FROM counted
    UNION ALL
    SELECT tourney_id, tourney_date, match_num, minutes, 0, loser_id, winner_rank_points, COLUMNS('^l_'), COLUMNS('^w_')
    FROM counted)
WINDOW recent AS (
    PARTITION BY player_id ORDER BY tourney_date, tourney_id, match_num, results DESC
    ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
