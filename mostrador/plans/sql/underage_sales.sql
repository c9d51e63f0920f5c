SELECT vendedor, count(*) AS comprobables, count(*) FILTER (edad < pegi) AS a_menores,
       100 * a_menores / comprobables AS pct
FROM exact_sales
JOIN customers_clean USING (cliente_id)
JOIN listings USING (juego_id, plataforma)
WHERE edad BETWEEN 1 AND 119 AND pegi IS NOT NULL
GROUP BY vendedor
