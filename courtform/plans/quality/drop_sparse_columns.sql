SELECT column_name, 100.0 * (row_count - value_count) / nullif(row_count, 0) AS null_pct,
       2 * value_count >= row_count AS kept
FROM (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (row_id))) FROM filled)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE value_count)
