SELECT count(venta_id) AS total_ventas,
       sum(cantidad)::BIGINT AS total_unidades_vendidas,
       sum(total)::DOUBLE AS ingresos_totales_soles,
       sign(sum(total))
           * ((abs(sum(total) * 200)::HUGEINT + count(total)) // nullif(2 * count(total), 0)) / 100 AS ticket_promedio,
       count(DISTINCT cliente_id) AS clientes_activos,
       count(DISTINCT juego_id) AS juegos_vendidos
FROM exact_sales
