WITH RECURSIVE reach AS (
    SELECT player_id, player_id AS other FROM id_names
    UNION
    SELECT reach.player_id, namesake.player_id
    FROM reach JOIN id_names own ON own.player_id = reach.other JOIN id_names namesake USING (player_name)
), members AS (
    SELECT player_id, min(other) AS group_id FROM reach GROUP BY ALL
)
SELECT player_id, group_id, group_players, group_names
FROM members JOIN (
    SELECT group_id, count(DISTINCT player_id) AS group_players, count(DISTINCT player_name) AS group_names
    FROM members JOIN id_names USING (player_id) GROUP BY ALL
) USING (group_id)
