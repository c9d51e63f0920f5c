SELECT actor AS cliente_id,
       count(*) FILTER (evento = 'PURCHASE') AS compras_en_log,
       count(*) FILTER (evento = 'LOGIN') AS sesiones_log
FROM parsed_log
WHERE actor <> 'SISTEMA' AND evento IN ('PURCHASE', 'LOGIN')
GROUP BY actor
