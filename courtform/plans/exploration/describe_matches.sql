SELECT column_name, count(value) AS value_count, avg(value) AS mean,
       if(column_name = 'tourney_date', NULL, stddev_samp(value)) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max_value
FROM (
    SELECT (tourney_date - DATE '1970-01-01')::DOUBLE AS tourney_date,
           COLUMNS('^(draw_size|match_num|best_of|minutes|[wl]_.*|(winner|loser)_(id|seed|ht|age|rank.*))$')::DOUBLE
    FROM dated
    UNION ALL BY NAME SELECT NULL AS tourney_date
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
