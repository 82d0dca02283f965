SELECT row_id, filled.winner_name, filled.winner_ht, filled.loser_name, filled.loser_ht,
       (filled.winner_ht IS DISTINCT FROM clean.winner_ht)::INT
           + (filled.loser_ht IS DISTINCT FROM clean.loser_ht)::INT AS filled
FROM filled JOIN clean USING (row_id)
