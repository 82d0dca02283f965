SELECT circuit_id, boundary, ranking_date::VARCHAR AS list_date, rank, player, player_name
FROM (
    SELECT 'oldest' AS boundary, * FROM lists
    QUALIFY row_number() OVER (PARTITION BY circuit_id ORDER BY ranking_date, rank, player) = 1
    UNION ALL
    SELECT 'newest', * FROM lists
    QUALIFY row_number() OVER (PARTITION BY circuit_id ORDER BY ranking_date DESC, rank, player) = 1
) LEFT JOIN first_names USING (player)
