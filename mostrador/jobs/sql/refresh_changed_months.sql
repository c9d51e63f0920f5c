WITH left_months AS (
    SELECT DISTINCT old.anio, old.mes, true AS was_left
    FROM exact_sales old
    JOIN merged_sales USING (venta_id)
    WHERE entrega_id IS NOT NULL
)
SELECT s.anio, s.mes, count(venta_id) AS num_transacciones, sum(cantidad)::BIGINT AS total_unidades,
       sum(total)::DOUBLE AS ingresos_mes,
       sign(sum(total))
           * ((abs(sum(total) * 200)::HUGEINT + count(total)) // nullif(2 * count(total), 0)) / 100 AS ticket_promedio,
       count(DISTINCT cliente_id) AS clientes_unicos,
       count(entrega_id) + count(was_left) > 0 AS actualizado
FROM merged_sales s
LEFT JOIN left_months m ON m.anio IS NOT DISTINCT FROM s.anio AND m.mes IS NOT DISTINCT FROM s.mes
GROUP BY ALL
