WITH numbered AS (
    SELECT *, list_sort([winner_id, loser_id]) AS pair,
           row_number() OVER (ORDER BY tourney_date, tourney_id, match_num, row_id) AS nth
    FROM clean
)
SELECT own.row_id, own.winner_id, own.loser_id,
       count(*) FILTER (met.winner_id = own.winner_id) AS winner_prior_wins,
       count(*) FILTER (met.winner_id = own.loser_id) AS loser_prior_wins,
       max(met.tourney_date) AS last_meeting_date, arg_max(met.winner_id, met.nth) AS last_winner_id
FROM numbered own LEFT JOIN numbered met ON met.pair = own.pair AND met.nth < own.nth
WHERE own.winner_id <> own.loser_id GROUP BY ALL
UNION ALL BY NAME
SELECT row_id, winner_id, loser_id FROM clean WHERE winner_id = loser_id
