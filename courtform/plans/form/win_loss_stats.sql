SELECT * FROM side_stats
