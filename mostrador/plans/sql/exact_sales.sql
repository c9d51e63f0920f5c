-- The cleaned sales, with money still decimal.
SELECT * EXCLUDE (intento),
       month(fecha)::INTEGER AS mes,
       year(fecha)::INTEGER AS anio,
       quarter(fecha)::INTEGER AS trimestre,
       precio::DECIMAL(28, 2) * cantidad AS total
FROM priced_sales
WHERE intento = 1
