WITH totals AS (
    SELECT distrito, anio, trimestre, juego_id, titulo, coalesce(sum(cantidad), 0)::BIGINT AS unidades,
           coalesce(sum(total), 0)::DOUBLE AS ingresos
    FROM wide_sales
    WHERE fecha IS NOT NULL AND distrito IS NOT NULL AND titulo IS NOT NULL
    GROUP BY ALL
)
SELECT distrito, anio, trimestre,
       row_number() OVER (
           PARTITION BY distrito, anio, trimestre ORDER BY unidades DESC, ingresos DESC, juego_id
       )::INTEGER AS posicion,
       juego_id, titulo, unidades, ingresos
FROM totals
QUALIFY posicion <= 3
