WITH numbered AS (
    SELECT *, count(*) FILTER (evento = 'LOGIN') OVER (PARTITION BY actor ORDER BY ts, num_linea) AS logins
    FROM parsed_log
    WHERE actor <> 'SISTEMA'
),
inside AS (
    SELECT *
    FROM numbered
    WHERE logins > 0
    QUALIFY count(*) FILTER (evento = 'LOGOUT') OVER (PARTITION BY actor, logins ORDER BY ts, num_linea)
            = (evento = 'LOGOUT')::INTEGER
)
SELECT min(num_linea) FILTER (evento = 'LOGIN') AS num_linea, actor AS cliente_id, min(ts) AS inicio, max(ts) AS fin,
       date_diff('second', min(ts), max(ts)) AS duracion_seg,
       count(*) FILTER (evento = 'VIEW_GAME') AS vistas,
       count(*) FILTER (evento = 'ADD_CART') AS carritos,
       count(*) FILTER (evento = 'PURCHASE') AS compras,
       bool_or(evento = 'LOGOUT') AS cerrada
FROM inside
GROUP BY actor, logins
