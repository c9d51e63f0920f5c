SELECT grouping(categoria, plataforma, periodo)::INTEGER AS nivel, categoria, plataforma, periodo,
       count(*) AS ventas, coalesce(sum(cantidad), 0)::BIGINT AS unidades,
       coalesce(sum(total), 0)::DOUBLE AS ingresos, count(DISTINCT cliente_id) AS clientes
FROM (SELECT *, strftime(fecha, '%Y-%m') AS periodo FROM wide_sales)
GROUP BY CUBE (categoria, plataforma, periodo)
HAVING count(*) > 0
