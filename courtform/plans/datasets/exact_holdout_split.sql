SELECT row_id, year(tourney_date)::INT AS tourney_year, winner,
       if(row_number() OVER (ORDER BY md5('split:42:' || row_id)) <= (count(*) OVER () + 4) // 5, 'test', 'train')
           AS split
FROM sides
