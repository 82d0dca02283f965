SELECT tourney_year,
       CASE WHEN tourney_year < 1991 THEN 'before_1991'
            WHEN tourney_level IS NULL OR tourney_level NOT IN ('G', 'F', 'M', 'A') THEN 'other_level'
            WHEN contains(tourney_name, 'Laver Cup') THEN 'excluded_event'
            ELSE 'kept' END AS outcome,
       count(*) AS row_count, count(DISTINCT tourney_id) AS tournaments,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY tourney_year) AS pct_of_year
FROM dated GROUP BY 1, 2
