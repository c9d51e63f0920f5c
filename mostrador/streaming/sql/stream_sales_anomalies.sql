WITH counts AS (SELECT plataforma, fecha, count(*) AS n FROM till_sales WHERE plataforma IS NOT NULL GROUP BY ALL),
days AS (SELECT unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha FROM counts),
judged AS (
    SELECT plataforma, fecha, coalesce(n, 0) AS ventas, count(*) OVER before AS known,
           coalesce(sum(n) OVER before, 0) AS s, coalesce(sum(n * n) OVER before, 0) AS q
    FROM (SELECT DISTINCT plataforma, days.fecha FROM counts, days)
    LEFT JOIN counts USING (plataforma, fecha)
    WINDOW before AS (PARTITION BY plataforma ORDER BY fecha ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT plataforma, fecha, ventas, s / 14 AS media, sqrt(14 * q - s * s) / 14 AS desviacion,
       CASE WHEN 14 * ventas > s THEN 'alta' ELSE 'baja' END AS tipo
FROM judged
WHERE known = 14 AND (14 * ventas - s) * (14 * ventas - s) > 9 * (14 * q - s * s)
