SELECT check_name, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS distinct_keys,
       count(*) FILTER (n > 1) AS repeated_keys, row_count = distinct_keys AS is_unique
FROM unnest(['match_key', 'tournament_id', 'one_final', 'player_id', 'ranking_key']) checks(check_name)
LEFT JOIN (
    SELECT 'match_key' AS check_name, count(*) AS n FROM clean GROUP BY tourney_id, tourney_date, match_num
    UNION ALL SELECT 'tournament_id', count(DISTINCT (tourney_name, surface, draw_size, tourney_level, tourney_date))
              FROM clean GROUP BY tourney_id
    UNION ALL SELECT 'one_final', count(*) FROM clean WHERE round = 'F' GROUP BY tourney_id
    UNION ALL SELECT 'player_id', count(*) FROM id_names GROUP BY player_id
    UNION ALL SELECT 'ranking_key', count(*) FROM lists GROUP BY circuit_id, ranking_date, player
) USING (check_name)
GROUP BY check_name
