WITH both_tosses AS (
    SELECT one.player_id AS player_1, player_id_p2 AS player_2, 1 - results AS winner,
           one.*, two.* EXCLUDE (row_id_p2, tourney_id_p2, tourney_date_p2, match_num_p2), event.* EXCLUDE (row_id)
    FROM history one
    JOIN (SELECT COLUMNS('(.*)') AS '\1_p2' FROM history) two ON row_id_p2 = one.row_id AND results_p2 != results
    JOIN (SELECT row_id, COLUMNS('_t$') FROM labelled) event ON event.row_id = one.row_id
), contents AS (
    UNPIVOT (SELECT typeof(list(COLUMNS(*))) || coalesce(to_json(list(COLUMNS(*))), '[]') AS '\0'
             FROM (FROM both_tosses ORDER BY row_id, results))
    ON COLUMNS(*) INTO NAME column_name VALUE content
), naming AS (
    SELECT ['id', 'seed', 'entry', 'name', 'hand', 'ht', 'ioc', 'age', 'rank', 'rank_points'] AS details,
           ['ace', 'df', 'svpt', '1stin', '1stwon', '2ndwon', 'svgms', 'bpsaved', 'bpfaced'] AS serve,
           ['tourney_name', 'surface', 'draw_size', 'tourney_level'] AS described
), one_side AS (
    SELECT described, flatten([
        described, ['tourney_year'], ['player_' || x FOR x IN details], ['p_' || x FOR x IN serve],
        ['opponent_' || x FOR x IN details], ['o_' || x FOR x IN serve],
        ['score', 'best_of', 'round', 'minutes', 'results'],
        ['p_' || x || '_mean_last5' FOR x IN serve], ['opponent_rank_points_mean_last5'],
        ['o_' || x || '_mean_last5' FOR x IN serve], ['minutes_mean_last5', 'minutes_sum_last5', 'results_sum_last5']
    ]) AS side
    FROM naming
), ordered AS (
    SELECT flatten([
        ['tourney_id', 'tourney_date', 'match_num', 'player_1', 'player_2', 'winner'],
        side, [x || '_p2' FOR x IN side], [x || '_t' FOR x IN described || ['tourney_date', 'tourney_year']]
    ]) AS names
    FROM one_side
)
SELECT column_name, position, nullif(first(column_name) OVER alike, column_name) AS same_as,
       row_number() OVER alike = 1 AS kept
FROM (SELECT *, list_position(names, column_name)::INT AS position FROM contents, ordered)
WHERE column_name != 'row_id'
WINDOW alike AS (PARTITION BY content ORDER BY position)
