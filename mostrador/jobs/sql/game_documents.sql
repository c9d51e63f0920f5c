SELECT g.*,
       {
           'total_ventas_unidades': coalesce(units, 0)::BIGINT,
           'ingresos_acumulados': coalesce(revenue, 0)::DOUBLE,
           'puntuacion_promedio': puntuacion_promedio,
           'total_resenas': coalesce(total_resenas, 0)
       } AS metricas
FROM valid_games g
LEFT JOIN (SELECT juego_id, sum(cantidad) AS units, sum(total) AS revenue FROM exact_sales GROUP BY ALL)
    USING (juego_id)
LEFT JOIN game_ratings USING (juego_id)
