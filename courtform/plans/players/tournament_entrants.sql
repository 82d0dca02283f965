SELECT * FROM entrants
