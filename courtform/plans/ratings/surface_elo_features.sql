WITH RECURSIVE games AS (
    SELECT surface, player_id, opponent_id, tourney_year, results FROM views
    WHERE player_id <> opponent_id AND surface IS NOT NULL
), elo AS (
    SELECT DISTINCT surface, player_id, 1991 AS tourney_year, 1500::DOUBLE AS rating FROM games
    UNION ALL
    SELECT own.surface, own.player_id, own.tourney_year + 1,
           own.rating + least(32, 700 / greatest(count(results), 1))
               * coalesce(sum(results - 1 / (1 + 10 ** ((other.rating - own.rating) / 400))), 0)
    FROM elo own
    LEFT JOIN games USING (surface, player_id, tourney_year)
    LEFT JOIN elo other ON other.surface = own.surface AND other.player_id = games.opponent_id
    WHERE own.tourney_year < (SELECT max(tourney_year) FROM games)
    GROUP BY own.surface, own.player_id, own.tourney_year, own.rating
)
SELECT row_id, w.rating AS winner_rating, l.rating AS loser_rating,
       1 / (1 + 10 ** ((l.rating - w.rating) / 400)) AS winner_chance
FROM (SELECT * REPLACE (if(winner_id = loser_id, NULL, surface) AS surface) FROM clean) rated
LEFT JOIN elo w ON w.surface = rated.surface AND w.tourney_year = rated.tourney_year AND w.player_id = winner_id
LEFT JOIN elo l ON l.surface = rated.surface AND l.tourney_year = rated.tourney_year AND l.player_id = loser_id
