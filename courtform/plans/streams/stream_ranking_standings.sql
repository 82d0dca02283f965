SELECT circuit_id, player, count(*) AS weeks_ranked, count(*) FILTER (rank = 1) AS weeks_at_one,
       min(rank) AS best_rank, first(ranking_date ORDER BY rank, ranking_date) AS best_rank_date,
       max(ranking_date) AS last_date, first(rank ORDER BY ranking_date DESC, rank) AS last_rank
FROM lists GROUP BY ALL
