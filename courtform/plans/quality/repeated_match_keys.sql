SELECT tourney_id, tourney_date, match_num, sum(n)::BIGINT AS row_count, count(*) AS versions,
       min(first_id) AS first_row_id, max(last_id) AS last_row_id,
       CASE WHEN count(*) = 1 THEN 'copy'
            WHEN count(DISTINCT list_sort([winner_id, loser_id])) = 1 THEN 'correction'
            ELSE 'clash' END AS kind
FROM (SELECT * EXCLUDE (row_id), count(*) AS n, min(row_id) AS first_id, max(row_id) AS last_id FROM dated GROUP BY ALL)
GROUP BY tourney_id, tourney_date, match_num HAVING sum(n) > 1
