SELECT circuit_id, ranking_date AS missing_date, count(*) OVER (PARTITION BY circuit_id) AS missing_total
FROM (
    SELECT circuit_id,
           unnest(generate_series(min(ranking_date), max(ranking_date), INTERVAL 1 DAY))::DATE AS ranking_date
    FROM lists GROUP BY circuit_id
) ANTI JOIN lists USING (circuit_id, ranking_date)
WHERE isodow(ranking_date) = 1
