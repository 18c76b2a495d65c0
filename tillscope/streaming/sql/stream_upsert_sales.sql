SELECT * FROM newest_deliveries
