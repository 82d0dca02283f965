SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max_value
FROM (
    SELECT COLUMNS('_last5$') FROM history
    UNION ALL BY NAME SELECT NULL AS results_sum_last5
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
