SELECT row_id, results, player_id, player_rank AS stated_rank, ranking_date,
       (tourney_date - ranking_date)::INT AS days_old, rank AS listed_rank, points AS listed_points,
       coalesce(player_rank, rank) AS filled_rank
FROM views ASOF LEFT JOIN (
    FROM lists QUALIFY row_number() OVER (PARTITION BY player, ranking_date ORDER BY rank, points DESC NULLS LAST) = 1
) ON player_id = player AND tourney_date >= ranking_date
