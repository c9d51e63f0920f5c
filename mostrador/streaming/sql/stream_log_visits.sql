WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY actor ORDER BY ts, num_linea) + INTERVAL 1800 SECOND AS after_pause
    FROM parsed_log
    WHERE actor <> 'SISTEMA'
)
SELECT actor AS cliente_id, min(ts) AS inicio, max(ts) AS fin, count(*) AS eventos,
       count(*) FILTER (evento = 'PURCHASE') AS compras
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY actor ORDER BY ts, num_linea) AS visit FROM marked)
GROUP BY actor, visit
