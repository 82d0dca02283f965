SELECT stage, column_name, row_count, row_count - value_count AS null_count,
       100.0 * (row_count - value_count) / nullif(row_count, 0) AS null_pct
FROM (
    UNPIVOT (
        SELECT 'raw' AS stage, count(*) AS row_count, count(COLUMNS(* EXCLUDE (row_id, tourney_year))) FROM dated
        UNION ALL SELECT 'clean', count(*), count(COLUMNS(* EXCLUDE (row_id, tourney_year))) FROM clean
        UNION ALL SELECT 'filled', count(*), count(COLUMNS(* EXCLUDE (row_id, tourney_year))) FROM filled)
    ON COLUMNS(* EXCLUDE (stage, row_count)) INTO NAME column_name VALUE value_count)
