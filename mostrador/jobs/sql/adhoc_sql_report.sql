-- The default report: stock turnover per studio.
WITH sold AS (SELECT * FROM wide_sales WHERE desarrollador IS NOT NULL),
shelved AS (
    SELECT desarrollador, sum(stock) AS stock
    FROM inventory_from_xml
    JOIN (SELECT DISTINCT desarrollador, juego_id, plataforma FROM sold) USING (juego_id, plataforma)
    GROUP BY ALL
)
SELECT desarrollador, count(DISTINCT juego_id) AS juegos, sum(cantidad)::BIGINT AS unidades,
       sum(total)::DOUBLE AS ingresos, max(fecha)::VARCHAR AS ultima_venta, coalesce(max(stock), 0)::BIGINT AS stock,
       sum(cantidad) / nullif(max(stock), 0) AS rotacion
FROM sold
LEFT JOIN shelved USING (desarrollador)
GROUP BY desarrollador
