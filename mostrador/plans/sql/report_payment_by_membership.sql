SELECT nivel_membresia, metodo_pago, count(*) AS frecuencia
FROM wide_sales
WHERE nivel_membresia IS NOT NULL
GROUP BY ALL
ORDER BY nivel_membresia, frecuencia DESC, metodo_pago
