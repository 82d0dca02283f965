SELECT tourney_year, tourney_level, count(*) AS row_count, count(*) FILTER (w < l) AS favourite_wins,
       count(*) FILTER (w > l) AS upsets, count(*) FILTER (w = l) AS ties,
       (favourite_wins + ties / 2) / row_count AS accuracy
FROM (SELECT *, coalesce(winner_rank, 'inf') AS w, coalesce(loser_rank, 'inf') AS l FROM clean)
GROUP BY tourney_year, tourney_level
