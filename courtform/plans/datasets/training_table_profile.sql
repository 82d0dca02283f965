WITH examples AS (
    SELECT row_id, winner, match_num, player_1, player_2,
           COLUMNS('^(draw_size|tourney_year|best_of|minutes.*|opponent_rank_points_mean_last5)(_p2|_t)?$'),
           COLUMNS('^(player|opponent)_(seed|ht|age|rank|rank_points)(_p2)?$'),
           if(('0x' || md5('split:42:' || row_id)[:8])::BIGINT / 2 ** 32 < 0.2, 'test', 'train') AS split
    FROM labelled
), counted AS (
    SELECT split AS part, count(*) AS row_count, 100 * avg(winner) AS label_1_pct, count(COLUMNS(*))
    FROM examples GROUP BY part
)
SELECT part AS split, row_count, (count(*) OVER (PARTITION BY part))::INT AS column_count,
       100 - label_1_pct AS label_0_pct, label_1_pct,
       column_name, row_count - value_count AS null_count, 100.0 * null_count / row_count AS null_pct
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (part, row_count, label_1_pct)) INTO NAME column_name VALUE value_count)
