SELECT fecha, count(*) AS ventas, coalesce(sum(cantidad), 0)::BIGINT AS unidades,
       coalesce(sum(total), 0)::DOUBLE AS ingresos, max(ts) AS ultima_venta
FROM till_sales
GROUP BY fecha
