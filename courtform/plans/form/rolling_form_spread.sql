SELECT row_id, results, player_id,
       stddev_samp(COLUMNS('^(minutes|p_ace|p_svpt)$')) OVER recent AS '\1_std_last5',
       min(COLUMNS('^(minutes|p_ace|p_svpt)$')) OVER recent AS '\1_min_last5',
       max(COLUMNS('^(minutes|p_ace|p_svpt)$')) OVER recent AS '\1_max_last5',
       median(COLUMNS('^(minutes|p_ace|p_svpt)$')) OVER recent AS '\1_median_last5'
FROM careers
WINDOW recent AS (PARTITION BY player_id ORDER BY nth ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
