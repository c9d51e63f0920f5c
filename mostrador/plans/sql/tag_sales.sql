SELECT tag, count(DISTINCT juego_id) AS juegos, count(*) AS ventas, coalesce(sum(cantidad), 0)::BIGINT AS unidades,
       coalesce(sum(total), 0)::DOUBLE AS ingresos, count(DISTINCT cliente_id) AS clientes
FROM (SELECT *, unnest(list_distinct([lower(trim(t, ' ')) FOR t IN tags])) AS tag FROM wide_sales)
WHERE tag <> ''
GROUP BY tag
