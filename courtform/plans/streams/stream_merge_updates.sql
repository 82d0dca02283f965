SELECT * FROM newest_updates
