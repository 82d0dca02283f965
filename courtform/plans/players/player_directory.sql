SELECT * FROM id_names
