SELECT * REPLACE (precio_base::DOUBLE AS precio_base)
FROM listings
