SELECT * EXCLUDE (recibido) REPLACE (precio::DOUBLE AS precio)
FROM delivered_sales
