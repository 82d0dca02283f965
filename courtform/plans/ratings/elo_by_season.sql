WITH RECURSIVE games AS (
    SELECT player_id, opponent_id, tourney_year, results FROM views WHERE player_id <> opponent_id
), elo AS (
    SELECT DISTINCT player_id, 1990 AS tourney_year, 0::BIGINT AS match_count, 0::BIGINT AS wins,
           0::DOUBLE AS expected_wins, 1500::DOUBLE AS rating_start, 1500::DOUBLE AS rating_end
    FROM games
    UNION ALL
    SELECT own.player_id, own.tourney_year + 1, count(results) AS played, coalesce(sum(results), 0) AS won,
           coalesce(sum(1 / (1 + 10 ** ((other.rating_end - own.rating_end) / 400))), 0) AS expected,
           own.rating_end, own.rating_end + least(32, 700 / greatest(played, 1)) * (won - expected)
    FROM elo own
    LEFT JOIN games ON games.player_id = own.player_id AND games.tourney_year = own.tourney_year + 1
    LEFT JOIN elo other ON other.player_id = games.opponent_id
    WHERE own.tourney_year < (SELECT max(tourney_year) FROM games)
    GROUP BY own.player_id, own.tourney_year, own.rating_end
)
SELECT * FROM elo WHERE match_count > 0
