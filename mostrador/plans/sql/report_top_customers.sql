SELECT cliente_id, nombre, nivel_membresia, distrito, count(venta_id) AS num_compras, sum(total)::DOUBLE AS gasto_total,
       sign(sum(total))
           * ((abs(sum(total) * 200)::HUGEINT + count(total)) // nullif(2 * count(total), 0)) / 100 AS ticket_promedio,
       max(fecha) AS ultima_compra
FROM wide_sales
WHERE nombre IS NOT NULL
GROUP BY ALL
ORDER BY gasto_total DESC, cliente_id
LIMIT 10
