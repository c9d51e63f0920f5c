WITH spend AS (
    SELECT cliente_id, sum(total) AS gasto FROM exact_sales WHERE cliente_id IS NOT NULL GROUP BY ALL HAVING gasto > 0
),
ranked AS (
    SELECT *, row_number() OVER best AS posicion, sum(gasto) OVER best AS so_far, sum(gasto) OVER () AS revenue
    FROM spend
    WINDOW best AS (ORDER BY gasto DESC, cliente_id)
)
SELECT cliente_id, gasto::DOUBLE AS gasto, posicion, 100 * so_far::DOUBLE / revenue::DOUBLE AS pct_acumulado,
       CASE
           WHEN 100 * (so_far - gasto) < 80 * revenue THEN 'A'
           WHEN 100 * (so_far - gasto) < 95 * revenue THEN 'B'
           ELSE 'C'
       END AS clase
FROM ranked
