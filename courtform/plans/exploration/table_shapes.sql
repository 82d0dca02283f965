SELECT 'tour_matches' AS table_name, count(*) AS row_count,
       (SELECT count(*)::INT FROM (DESCRIBE tour_matches)) AS column_count
FROM tour_matches
UNION ALL
SELECT 'tour_rankings', count(*), (SELECT count(*)::INT FROM (DESCRIBE tour_rankings)) FROM tour_rankings
UNION ALL
SELECT 'match_updates', count(*), (SELECT count(*)::INT FROM (DESCRIBE match_updates)) FROM match_updates
UNION ALL
SELECT 'upcoming_matches', count(*), (SELECT count(*)::INT FROM (DESCRIBE upcoming_matches)) FROM upcoming_matches
UNION ALL
SELECT 'feed_lines', count(*), (SELECT count(*)::INT FROM (DESCRIBE feed_lines)) FROM feed_lines
UNION ALL
SELECT 'record_requests', count(*), (SELECT count(*)::INT FROM (DESCRIBE record_requests)) FROM record_requests
UNION ALL
SELECT 'split_requests', count(*), (SELECT count(*)::INT FROM (DESCRIBE split_requests)) FROM split_requests
