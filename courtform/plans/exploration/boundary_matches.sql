SELECT boundary, row_id, tourney_date::VARCHAR AS match_date, winner_name, loser_name
FROM ((SELECT 'oldest' AS boundary, * FROM dated ORDER BY tourney_date, row_id LIMIT 1)
      UNION ALL (SELECT 'newest', * FROM dated ORDER BY tourney_date DESC, row_id LIMIT 1))
