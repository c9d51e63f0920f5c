WITH months AS (
    SELECT cliente_id, anio, mes, count(*) AS compras, coalesce(sum(total), 0) AS gasto
    FROM exact_sales
    WHERE cliente_id IS NOT NULL
    GROUP BY ALL
)
SELECT cliente_id, nombre, nivel_membresia,
       {'compras': sum(compras)::BIGINT, 'gasto': sum(gasto)::DOUBLE} AS resumen,
       coalesce(
           list({'anio': anio, 'mes': mes, 'compras': compras, 'gasto': gasto::DOUBLE} ORDER BY anio, mes)
               FILTER (anio IS NOT NULL),
           []
       ) AS meses
FROM months
LEFT JOIN customers_clean USING (cliente_id)
GROUP BY cliente_id, nombre, nivel_membresia
