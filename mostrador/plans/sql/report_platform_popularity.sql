WITH totals AS (SELECT plataforma, count(*) AS num_ventas, (SELECT count(*) FROM exact_sales) AS overall
                FROM exact_sales GROUP BY plataforma)
SELECT plataforma, num_ventas, (2000 * num_ventas + overall) // (2 * overall) / 10 AS cuota_mercado_pct
FROM totals
ORDER BY num_ventas DESC, plataforma NULLS FIRST
