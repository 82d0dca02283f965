SELECT tourney_id, tourney_name, surface, draw_size, tourney_level, tourney_date, tourney_year, best_of,
       count(*) AS match_rows
FROM clean GROUP BY ALL
