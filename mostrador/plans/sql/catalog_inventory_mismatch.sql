SELECT juego_id, plataforma,
       CASE
           WHEN count(archivo) = 0 THEN 'sin_inventario'
           WHEN count(c.juego_id) = 0 THEN 'sin_catalogo'
           WHEN bool_or(precio_inv <> precio_base) THEN 'precio_distinto'
       END AS estado,
       any_value(precio_base) AS precio_base, count(archivo) AS entradas, coalesce(sum(stock), 0)::BIGINT AS stock,
       min(precio_inv) AS precio_min, max(precio_inv) AS precio_max
FROM catalog_by_platform c
FULL JOIN inventory_from_xml USING (juego_id, plataforma)
WHERE juego_id IS NOT NULL AND plataforma IS NOT NULL
GROUP BY 1, 2
HAVING estado IS NOT NULL
