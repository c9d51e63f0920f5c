SELECT *, rank() OVER (PARTITION BY anio, mes ORDER BY ingresos DESC) AS posicion
FROM (
    SELECT vendedor, anio, mes, count(*) AS ventas, coalesce(sum(cantidad), 0)::BIGINT AS unidades,
           coalesce(sum(total), 0)::DOUBLE AS ingresos, count(DISTINCT cliente_id) AS clientes
    FROM exact_sales
    WHERE fecha IS NOT NULL AND vendedor IS NOT NULL
    GROUP BY ALL
)
