SELECT anio, mes, count(venta_id) AS num_transacciones, sum(cantidad)::BIGINT AS total_unidades,
       sum(total)::DOUBLE AS ingresos_mes,
       sign(sum(total))
           * ((abs(sum(total) * 200)::HUGEINT + count(total)) // nullif(2 * count(total), 0)) / 100 AS ticket_promedio,
       count(DISTINCT cliente_id) AS clientes_unicos
FROM exact_sales
GROUP BY ALL
ORDER BY anio NULLS FIRST, mes
