WITH form AS (
    SELECT row_id, results, tourney_date, surface, draw_size, best_of,
           COLUMNS('^(player|opponent)_(seed|ht|age|rank|rank_points)$'),
           avg(COLUMNS('^([po]_.*|opponent_rank_points|minutes)$')) OVER recent AS '\1_mean_last5',
           (sum(COLUMNS('^(minutes|results)$')) OVER recent)::DOUBLE AS '\1_sum_last5'
    FROM careers
    WHERE row_id IN (SELECT max(row_id) FROM clean GROUP BY tourney_id, tourney_date, match_num)
    WINDOW recent AS (PARTITION BY player_id ORDER BY nth ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT * FROM form
JOIN (SELECT row_id, 1 - results AS results, COLUMNS('(.*_last5)') AS '\1_p2' FROM form) USING (row_id, results)
