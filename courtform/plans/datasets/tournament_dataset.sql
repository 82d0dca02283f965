SELECT entrants.*, surface, draw_size::INT AS draw_size, tourney_level, best_of, tourney_year,
       player_id, hand, height::INT AS height, country, rank_next::INT AS rank,
       snapshots.* EXCLUDE (player_name, tourney_date, tourney_date_next, rank, rank_next)
FROM entrants
LEFT JOIN (
    SELECT DISTINCT tourney_id, tourney_name, tourney_date, surface, draw_size, tourney_level, best_of, tourney_year
    FROM clean
) USING (tourney_id, tourney_name, tourney_date)
LEFT JOIN profiles USING (player_name)
ASOF LEFT JOIN snapshots
    ON snapshots.player_name = entrants.player_name AND entrants.tourney_date > snapshots.tourney_date
WHERE entrants.tourney_date >= DATE '1991-03-01'
