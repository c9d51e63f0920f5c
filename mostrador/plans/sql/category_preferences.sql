WITH counts AS (
    SELECT CASE WHEN edad BETWEEN 1 AND 119 THEN edad // 10 * 10 END AS banda_edad, genero, categoria,
           count(*) AS ventas
    FROM wide_sales
    WHERE categoria IS NOT NULL
    GROUP BY ALL
)
SELECT *, 100 * ventas / sum(ventas) OVER (PARTITION BY banda_edad, genero) AS pct_segmento,
       pct_segmento / (100 * sum(ventas) OVER (PARTITION BY categoria) / sum(ventas) OVER ()) AS afinidad
FROM counts
