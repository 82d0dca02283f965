WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY circuit_id ORDER BY ranking_date, player) AS nth
    FROM lists LEFT JOIN first_names USING (player) WHERE rank = 1
), runs AS (
    SELECT *, nth - row_number() OVER (PARTITION BY circuit_id, player_name ORDER BY nth) AS run
    FROM numbered WHERE player_name IS NOT NULL
)
SELECT circuit_id, player_name, max(weeks) AS longest_streak, count(*) AS streaks,
       (row_number() OVER (PARTITION BY circuit_id ORDER BY max(weeks) DESC, player_name))::INT AS place
FROM (SELECT circuit_id, player_name, run, count(*) AS weeks FROM runs GROUP BY ALL)
GROUP BY circuit_id, player_name
