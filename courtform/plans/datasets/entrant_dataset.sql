WITH kept AS (
    FROM views WHERE row_id IN (SELECT max(row_id) FROM clean GROUP BY tourney_id, tourney_date, match_num)
), events AS (
    SELECT DISTINCT ON (tourney_id) tourney_id, tourney_date, surface, draw_size, tourney_level, best_of
    FROM kept ORDER BY tourney_date, match_num
), champions AS (
    SELECT DISTINCT ON (tourney_id) tourney_id, player_id AS champion
    FROM kept WHERE round = 'F' AND results = 1 ORDER BY tourney_date DESC, match_num DESC
), entries AS (
    SELECT DISTINCT ON (tourney_id, player_id) tourney_id, player_id, player_hand AS hand, player_ht AS height,
           player_age AS age, player_rank AS rank, player_rank_points AS rank_points
    FROM kept ORDER BY tourney_date, match_num, results DESC
), records AS (
    SELECT DISTINCT player_id AS holder, tourney_date AS through,
           sum(results) OVER so_far AS wins, sum(1 - results) OVER so_far AS losses
    FROM kept WINDOW so_far AS (PARTITION BY player_id ORDER BY tourney_date)
)
SELECT tourney_id, player_id, tourney_date, surface, draw_size, tourney_level, best_of, hand, height, age, rank,
       rank_points, coalesce(wins, 0)::BIGINT AS prior_wins, coalesce(losses, 0)::BIGINT AS prior_losses,
       wins / (wins + losses) AS win_percentage, coalesce(player_id = champion, false)::INT AS is_winner
FROM entries JOIN events USING (tourney_id) LEFT JOIN champions USING (tourney_id)
ASOF LEFT JOIN records ON holder = player_id AND tourney_date > through
WHERE tourney_date >= DATE '1991-03-01'
