WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY circuit_id ORDER BY ranking_date, player) AS nth FROM lists WHERE rank = 1
), runs AS (
    SELECT *, nth - row_number() OVER (PARTITION BY circuit_id, player ORDER BY nth) AS run FROM numbered
)
SELECT circuit_id, (row_number() OVER succession)::INT AS reign_no, player, min(ranking_date) AS first_date,
       max(ranking_date) AS last_date, count(*) AS weeks, lag(player) OVER succession AS previous_player
FROM runs GROUP BY circuit_id, player, run
WINDOW succession AS (PARTITION BY circuit_id ORDER BY min(nth))
