WITH purchases AS (
    SELECT e.num_linea, actor, objeto,
           CASE WHEN regexp_full_match(valor, '-?\d{1,16}(\.\d{1,2})?') THEN valor::DECIMAL(18, 2) END AS logged
    FROM parsed_log e
    LEFT JOIN log_details d ON d.num_linea = e.num_linea AND clave = 'total'
    WHERE evento = 'PURCHASE' AND actor <> 'SISTEMA'
)
SELECT num_linea, actor AS cliente_id, objeto AS venta_id, logged::DOUBLE AS total_log, total::DOUBLE AS total_venta,
       CASE
           WHEN s.venta_id IS NULL THEN 'sin_venta'
           WHEN s.cliente_id IS DISTINCT FROM actor THEN 'otro_cliente'
           WHEN logged IS NULL OR total IS NULL OR logged <> total THEN 'otro_total'
           ELSE 'conforme'
       END AS estado
FROM purchases
LEFT JOIN exact_sales s ON s.venta_id = objeto
