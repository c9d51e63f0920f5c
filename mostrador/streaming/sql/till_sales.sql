-- The till messages that are sales, each once.
SELECT DISTINCT * EXCLUDE (recibido), ts::DATE AS fecha, month(ts)::INTEGER AS mes, year(ts)::INTEGER AS anio,
       precio::DECIMAL(28, 2) * cantidad AS total
FROM ventas_tpv
WHERE precio > 0
