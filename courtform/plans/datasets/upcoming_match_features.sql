WITH drawn AS (
    SELECT *, strptime(tourney_date::VARCHAR, '%Y%m%d')::DATE AS day, (tourney_date // 10000)::INT AS tourney_year
    FROM upcoming_matches WHERE player_1 IS NOT NULL AND player_2 IS NOT NULL
), known AS (
    SELECT player_id, day, arg_max_null(COLUMNS('^player_(ht|rank|rank_points)$'), nth) AS '\1',
           arg_max_null(player_age + (day - tourney_date) / 365.25, nth) AS age,
           avg(opponent_rank_points) AS opponent_rank_points_mean_last5,
           avg(minutes) AS minutes_mean_last5, sum(minutes) AS minutes_sum_last5
    FROM (
        FROM (SELECT DISTINCT unnest([player_1, player_2]) AS player_id, day FROM drawn)
        JOIN careers USING (player_id) WHERE tourney_date < day
        QUALIFY row_number() OVER (PARTITION BY player_id, day ORDER BY nth DESC) <= 5)
    GROUP BY player_id, day
), blocks AS (
    SELECT fixture_id, slot, draw_size, tourney_year, NULL::DOUBLE AS player_seed, own.ht AS player_ht,
           own.age AS player_age, own.rank AS player_rank, own.rank_points AS player_rank_points,
           NULL::DOUBLE AS opponent_seed, other.ht AS opponent_ht, other.age AS opponent_age,
           other.rank AS opponent_rank, other.rank_points AS opponent_rank_points, best_of, NULL::DOUBLE AS minutes,
           own.opponent_rank_points_mean_last5, own.minutes_mean_last5, own.minutes_sum_last5
    FROM (SELECT *, [player_1, player_2] AS pair, unnest([1, 2]) AS slot FROM drawn) fixture
    LEFT JOIN known own ON own.player_id = pair[slot] AND own.day = fixture.day
    LEFT JOIN known other ON other.player_id = pair[3 - slot] AND other.day = fixture.day
)
SELECT fixture_id, match_num, player_1, player_2, one.* EXCLUDE (fixture_id, slot),
       two.* EXCLUDE (fixture_id_p2, slot_p2), drawn.draw_size AS draw_size_t, drawn.tourney_year AS tourney_year_t
FROM drawn
JOIN (FROM blocks WHERE slot = 1) one USING (fixture_id)
JOIN (SELECT COLUMNS('(.*)') AS '\1_p2' FROM blocks WHERE slot = 2) two ON fixture_id_p2 = fixture_id
