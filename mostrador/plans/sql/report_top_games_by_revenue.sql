SELECT row_number() OVER (ORDER BY sum(total) DESC, sum(cantidad) DESC, juego_id)::INTEGER AS posicion,
       juego_id, titulo, categoria,
       sum(cantidad)::BIGINT AS total_unidades,
       sum(total)::DOUBLE AS ingresos_total
FROM exact_sales
LEFT JOIN catalog_entries USING (juego_id)
WHERE juego_id IS NOT NULL
GROUP BY juego_id, titulo, categoria
QUALIFY posicion <= 10
ORDER BY posicion
