WITH priced AS (
    SELECT *, precio_base::DECIMAL(28, 2) * cantidad AS at_list
    FROM exact_sales
    JOIN listings USING (juego_id, plataforma)
    WHERE fecha IS NOT NULL AND cantidad > 0 AND precio_base > 0
)
SELECT categoria, anio, mes, count(*) AS ventas, count(*) FILTER (precio < precio_base) AS con_descuento,
       sum(at_list)::DOUBLE AS ingresos_lista, sum(total)::DOUBLE AS ingresos,
       100 * sum(at_list - total)::DOUBLE / sum(at_list)::DOUBLE AS pct_descuento
FROM priced
GROUP BY ALL
