SELECT *, count(*) OVER (PARTITION BY tourney_id) = 1 AS id_is_unique
FROM (SELECT DISTINCT tourney_id, tourney_name, surface, draw_size, tourney_level, tourney_date, tourney_year
      FROM clean)
