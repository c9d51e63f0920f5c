WITH totals AS (
    SELECT categoria, count(venta_id) AS num_ventas, sum(cantidad)::BIGINT AS total_unidades,
           sum(total)::DOUBLE AS ingresos_total,
           ((sum(precio) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 AS precio_promedio
    FROM wide_sales
    WHERE categoria IS NOT NULL
    GROUP BY categoria
)
SELECT *, (2000 * num_ventas + sum(num_ventas) OVER ()) // nullif(2 * sum(num_ventas) OVER (), 0) / 10 AS pct_ventas
FROM totals
ORDER BY ingresos_total DESC, categoria
