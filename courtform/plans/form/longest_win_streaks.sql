WITH streaks AS (
    SELECT player_id, count(*) AS wins, min(tourney_date) AS first_date, max(tourney_date) AS last_date
    FROM (SELECT *, nth - row_number() OVER (PARTITION BY player_id ORDER BY nth) AS run FROM careers WHERE results = 1)
    GROUP BY player_id, run
    QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY count(*) DESC, run) = 1
)
SELECT player_id, coalesce(wins, 0) AS longest_streak, first_date, last_date, current_streak
FROM (
    SELECT player_id, max(nth) - coalesce(max(nth) FILTER (results = 0), 0) AS current_streak FROM careers GROUP BY ALL
) LEFT JOIN streaks USING (player_id)
