SELECT row_id, year(tourney_date)::INT AS tourney_year, winner,
       if(('0x' || md5('split:42:' || row_id)[:8])::BIGINT / 2 ** 32 < 0.2, 'test', 'train') AS split
FROM sides
