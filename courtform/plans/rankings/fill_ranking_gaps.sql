WITH days AS (
    SELECT circuit_id, unnest(generate_series(min(ranking_date), max(ranking_date), INTERVAL 1 DAY))::DATE AS week_date
    FROM lists GROUP BY circuit_id
), in_force AS (
    SELECT days.*, ranking_date
    FROM days ASOF JOIN (SELECT DISTINCT circuit_id, ranking_date FROM lists) published
        ON days.circuit_id = published.circuit_id AND week_date >= ranking_date
    WHERE isodow(week_date) = 1
)
SELECT circuit_id, week_date, player, rank, points, ranking_date AS source_date, ranking_date < week_date AS carried
FROM in_force JOIN lists USING (circuit_id, ranking_date)
QUALIFY row_number() OVER (PARTITION BY circuit_id, week_date, player ORDER BY rank, points DESC NULLS LAST) = 1
