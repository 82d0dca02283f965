SELECT (SELECT count(*) FROM dated) AS match_rows,
       (SELECT count(*) FROM lists) AS ranking_rows,
       (SELECT count(*) FROM id_names) AS players,
       (SELECT min(tourney_date)::VARCHAR FROM dated) AS first_match_date,
       (SELECT max(tourney_date)::VARCHAR FROM dated) AS last_match_date,
       (SELECT min(ranking_date)::VARCHAR FROM lists) AS first_ranking_date,
       (SELECT max(ranking_date)::VARCHAR FROM lists) AS last_ranking_date,
       (SELECT count(*)
        FROM (SELECT unnest(generate_series(min(ranking_date), max(ranking_date), INTERVAL 1 DAY))::DATE AS day
              FROM lists)
        WHERE isodow(day) = 1 AND day NOT IN (SELECT ranking_date FROM lists)) AS missing_weeks,
       (SELECT count(*) FROM clean) AS clean_rows
