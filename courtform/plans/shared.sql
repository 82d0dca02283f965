-- Definitions that every job's SQL statement may use. DuckDB ignores those that a statement does not name.
WITH dated AS (
    SELECT * REPLACE (strptime(tourney_date::VARCHAR, '%Y%m%d')::DATE AS tourney_date),
           (tourney_date // 10000)::INT AS tourney_year
    FROM tour_matches
), clean AS (
    SELECT * FROM dated
    WHERE tourney_year >= 1991 AND tourney_level IN ('G', 'F', 'M', 'A')
      AND NOT contains(coalesce(tourney_name, ''), 'Laver Cup')
), lists AS (
    SELECT * REPLACE (strptime(ranking_date::VARCHAR, '%Y%m%d')::DATE AS ranking_date) FROM tour_rankings
), id_names AS (
    SELECT winner_id AS player_id, winner_name AS player_name FROM tour_matches
    UNION SELECT loser_id, loser_name FROM tour_matches
), first_names AS (
    SELECT player_id AS player, min(player_name) AS player_name FROM id_names GROUP BY ALL
), views AS (
    SELECT COLUMNS('^(row_id|tourney_.*|surface|draw_size|match_num|score|best_of|round|minutes)$'),
           COLUMNS('^winner_(.*)') AS 'player_\1', COLUMNS('^w_(.*)') AS 'p_\1',
           COLUMNS('^loser_(.*)') AS 'opponent_\1', COLUMNS('^l_(.*)') AS 'o_\1', 1 AS results
    FROM clean
    UNION ALL BY NAME
    SELECT COLUMNS('^(row_id|tourney_.*|surface|draw_size|match_num|score|best_of|round|minutes)$'),
           COLUMNS('^loser_(.*)') AS 'player_\1', COLUMNS('^l_(.*)') AS 'p_\1',
           COLUMNS('^winner_(.*)') AS 'opponent_\1', COLUMNS('^w_(.*)') AS 'o_\1', 0 AS results
    FROM clean
), careers AS (
    SELECT *, row_number() OVER (
        PARTITION BY player_id ORDER BY tourney_date, tourney_id, match_num, results DESC, row_id) AS nth
    FROM views
), history AS (
    SELECT * EXCLUDE (nth),
           avg(COLUMNS('^([po]_.*|opponent_rank_points|minutes)$')) OVER recent AS '\1_mean_last5',
           (sum(COLUMNS('^(minutes|results)$')) OVER recent)::DOUBLE AS '\1_sum_last5'
    FROM careers
    WINDOW recent AS (PARTITION BY player_id ORDER BY nth ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
), last_five AS (
    SELECT * FROM careers QUALIFY nth > max(nth) OVER (PARTITION BY player_id) - 5
), set_counts AS (
    SELECT row_id, (count(*) FILTER (finished AND a > b))::INT AS winner_sets,
           (count(*) FILTER (finished AND a < b))::INT AS loser_sets,
           coalesce(sum(a) FILTER (is_set), 0)::INT AS winner_games,
           coalesce(sum(b) FILTER (is_set), 0)::INT AS loser_games,
           CASE WHEN bool_or(token = 'W/O') THEN 'walkover' WHEN bool_or(token = 'RET') THEN 'retired'
                WHEN bool_or(token = 'DEF') THEN 'default' WHEN winner_sets + loser_sets > 0 THEN 'played'
                ELSE 'unknown' END AS ending
    FROM (
        SELECT *, regexp_full_match(token, '\d\d?-\d\d?(\(\d\d?\))?') AS is_set,
               try_cast(regexp_extract(token, '(\d+)-', 1) AS INT) AS a,
               try_cast(regexp_extract(token, '-(\d+)', 1) AS INT) AS b,
               regexp_full_match(token, '\[\d\d?-\d\d?\]')
                   OR is_set AND (greatest(a, b) >= 6 AND abs(a - b) >= 2 OR list_sort([a, b]) = [6, 7]) AS finished
        FROM (SELECT row_id, unnest(string_split(coalesce(score, ''), ' ')) AS token FROM tour_matches))
    GROUP BY row_id
), heights AS (
    SELECT player_name, max(player_ht) AS height FROM views GROUP BY ALL
), filled AS (
    SELECT clean.* REPLACE (coalesce(winner_ht, w.height) AS winner_ht, coalesce(loser_ht, l.height) AS loser_ht)
    FROM clean
    LEFT JOIN heights w ON w.player_name = winner_name
    LEFT JOIN heights l ON l.player_name = loser_name
), profiles AS (
    SELECT winner_id AS player_id, winner_name AS player_name, winner_hand AS hand,
           winner_ht AS height, winner_ioc AS country
    FROM filled
    UNION SELECT loser_id, loser_name, loser_hand, loser_ht, loser_ioc FROM filled
), sides AS (
    SELECT row_id, tourney_id, tourney_date, match_num,
           (md5('sides:42:' || row_id) >= '8')::INT AS winner,
           if(winner = 0, winner_id, loser_id) AS player_1, if(winner = 0, loser_id, winner_id) AS player_2
    FROM clean
), labelled AS (
    SELECT sides.*, one.* EXCLUDE (row_id, tourney_id, tourney_date, match_num),
           two.* EXCLUDE (row_id_p2, tourney_id_p2, tourney_date_p2, match_num_p2), event.* EXCLUDE (tourney_id_t)
    FROM sides
    JOIN history one ON one.row_id = sides.row_id AND one.results = 1 - winner
    JOIN (SELECT COLUMNS('(.*)') AS '\1_p2' FROM history) two ON row_id_p2 = sides.row_id AND results_p2 = winner
    JOIN (
        SELECT COLUMNS('^(tourney_.*|surface|draw_size)$') AS '\1_t' FROM clean
        QUALIFY row_number() OVER (PARTITION BY tourney_id ORDER BY row_id) = 1
    ) event ON tourney_id_t = sides.tourney_id
), side_stats AS (
    SELECT player_name, tourney_date, results, count(*) AS match_count, min(player_age) AS age,
           min(minutes) AS min_minutes, avg(minutes) AS mean_minutes, max(minutes) AS max_minutes,
           avg(COLUMNS('^p_(.*)')) AS '\1_mean', min(player_rank) AS rank
    FROM views WHERE player_name IS NOT NULL GROUP BY player_name, tourney_date, results
), snapshots AS (
    SELECT * EXCLUDE (wins, losses) REPLACE (
               last_value(rank_next IGNORE NULLS) OVER (PARTITION BY player_name ORDER BY tourney_date) AS rank_next),
           winner_counter / (winner_counter + loser_counter) AS win_percentage
    FROM (
        SELECT *, (sum(wins) OVER career)::INT AS winner_counter, (sum(losses) OVER career)::INT AS loser_counter,
               coalesce(lead(tourney_date) OVER career, tourney_date + 7) AS tourney_date_next,
               lead(rank) OVER career AS rank_next,
               avg(COLUMNS('^(mean_minutes|.*_mean)$')) OVER recent AS 'mean_\1_l5',
               min(min_minutes) OVER recent AS min_minutes_l5, max(max_minutes) OVER recent AS max_minutes_l5
        FROM (
            SELECT player_name, tourney_date, sum(match_count * results) AS wins,
                   sum(match_count * (1 - results)) AS losses, min(age) AS age, min(rank) AS rank,
                   min(min_minutes) AS min_minutes, max(max_minutes) AS max_minutes,
                   avg(COLUMNS('^(mean_minutes|.*_mean)$')) AS '\1'
            FROM side_stats GROUP BY player_name, tourney_date)
        WINDOW career AS (PARTITION BY player_name ORDER BY tourney_date),
               recent AS (PARTITION BY player_name ORDER BY tourney_date ROWS 4 PRECEDING))
), entrants AS (
    SELECT *, coalesce(player_name = winner_name, false)::INT AS is_winner
    FROM (SELECT DISTINCT tourney_id, tourney_name, tourney_date, player_name FROM views)
    LEFT JOIN (SELECT tourney_id, tourney_name, tourney_date, winner_name FROM clean WHERE round = 'F')
        USING (tourney_id, tourney_name, tourney_date)
), newest_updates AS (
    SELECT * REPLACE (strptime(tourney_date::VARCHAR, '%Y%m%d')::DATE AS tourney_date) FROM match_updates
    QUALIFY row_number() OVER (
        PARTITION BY tourney_id, match_updates.tourney_date, match_num ORDER BY issued_at DESC, update_id DESC) = 1
), merged AS (
    SELECT * EXCLUDE (row_id, issued_at, tourney_year),
           CASE WHEN update_id IS NULL THEN 'stored' WHEN count(row_id) OVER one_match > 0 THEN 'corrected'
                ELSE 'new' END AS origin
    FROM (FROM dated UNION ALL BY NAME FROM newest_updates)
    WINDOW one_match AS (PARTITION BY tourney_id, tourney_date, match_num)
    QUALIFY row_number() OVER (one_match ORDER BY row_id DESC NULLS FIRST) = 1
)
