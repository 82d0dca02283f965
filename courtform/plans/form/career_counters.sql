SELECT row_id, winner_name,
       nullif(count(winner_name) OVER (
           PARTITION BY winner_name ORDER BY tourney_date, tourney_id, match_num, row_id), 0)::INT AS winner_counter,
       loser_name,
       nullif(count(loser_name) OVER (
           PARTITION BY loser_name ORDER BY tourney_date, tourney_id, match_num, row_id), 0)::INT AS loser_counter
FROM clean
