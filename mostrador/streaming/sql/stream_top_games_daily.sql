WITH totals AS (
    SELECT fecha, juego_id, titulo, coalesce(sum(cantidad), 0)::BIGINT AS unidades,
           coalesce(sum(total), 0)::DOUBLE AS ingresos
    FROM till_sales
    JOIN listings USING (juego_id, plataforma)
    WHERE titulo IS NOT NULL
    GROUP BY ALL
)
SELECT fecha,
       row_number() OVER (PARTITION BY fecha ORDER BY unidades DESC, ingresos DESC, juego_id)::INTEGER AS posicion,
       juego_id, titulo, unidades, ingresos
FROM totals
QUALIFY posicion <= 10
