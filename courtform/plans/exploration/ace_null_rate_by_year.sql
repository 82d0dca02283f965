SELECT tourney_year, count(*) AS row_count, count(*) - count(w_ace) AS null_count,
       100.0 * null_count / row_count AS null_pct
FROM dated GROUP BY tourney_year
