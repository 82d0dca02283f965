WITH knockouts AS (
    SELECT *, list_position(['R128', 'R64', 'R32', 'R16', 'QF', 'SF', 'F'], round) AS stage FROM clean WHERE stage > 0
)
SELECT tourney_id, tourney_date, count(*) AS checked_rows, count(*) FILTER (misplaced) AS misplaced_rows,
       min(match_num) FILTER (misplaced) AS first_misplaced_num
FROM (
    SELECT *, EXISTS (
        FROM knockouts other
        WHERE other.tourney_id = own.tourney_id AND other.tourney_date = own.tourney_date
          AND other.stage > own.stage AND other.match_num < own.match_num) AS misplaced
    FROM knockouts own)
GROUP BY tourney_id, tourney_date HAVING bool_or(misplaced)
