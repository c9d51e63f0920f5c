SELECT * EXCLUDE (recibido)
FROM delivered_customers
