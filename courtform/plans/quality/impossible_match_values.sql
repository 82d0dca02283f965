SELECT row_id, side, rule
FROM (
    UNPIVOT (
        SELECT row_id, side,
               least(ace, df, svpt, "1stin", "1stwon", "2ndwon", svgms, bpsaved, bpfaced) < 0 AS negative_stat,
               "1stin" > svpt AS first_in_over_points, "1stwon" > "1stin" AS first_won_over_in,
               "2ndwon" > svpt - "1stin" AS second_won_over_played, bpsaved > bpfaced AS saved_over_faced
        FROM (SELECT row_id, 'winner' AS side, COLUMNS('^w_(.*)') AS '\1' FROM tour_matches
              UNION ALL SELECT row_id, 'loser', COLUMNS('^l_(.*)') FROM tour_matches))
    ON COLUMNS(* EXCLUDE (row_id, side)) INTO NAME rule VALUE broken)
WHERE broken
UNION ALL SELECT row_id, 'match', 'same_player' FROM tour_matches WHERE winner_id = loser_id
