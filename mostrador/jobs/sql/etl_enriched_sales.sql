SELECT * REPLACE (precio::DOUBLE AS precio, total::DOUBLE AS total)
FROM wide_sales
