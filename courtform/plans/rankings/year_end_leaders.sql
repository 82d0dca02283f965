SELECT circuit_id, year(ranking_date)::INT AS ranking_year,
       (row_number() OVER (PARTITION BY circuit_id, ranking_date ORDER BY rank, player))::INT AS place,
       ranking_date, rank, player, player_name
FROM (
    SELECT circuit_id, ranking_date, player, min(rank) AS rank FROM lists GROUP BY 1, 2, 3
    QUALIFY ranking_date = max(ranking_date) OVER (PARTITION BY circuit_id, year(ranking_date))
) LEFT JOIN first_names USING (player)
QUALIFY place <= 5
