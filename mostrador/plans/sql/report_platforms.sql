WITH totals AS (
    SELECT plataforma, count(venta_id) AS num_ventas, sum(cantidad)::BIGINT AS total_unidades,
           sum(total)::DOUBLE AS ingresos_total,
           ((sum(precio) * 200)::HUGEINT + count(*)) // (2 * count(*)) / 100 AS ticket_promedio
    FROM exact_sales
    GROUP BY plataforma
)
SELECT *,
       (2000 * num_ventas + sum(num_ventas) OVER ()) // nullif(2 * sum(num_ventas) OVER (), 0) / 10
           AS cuota_mercado_pct,
       (SELECT coalesce(sum(stock), 0)::BIGINT FROM inventory_from_xml i WHERE i.plataforma = t.plataforma)
           AS stock_actual
FROM totals t
ORDER BY ingresos_total DESC, plataforma NULLS FIRST
