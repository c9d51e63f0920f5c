-- The delivered CSV files whose header names their source's key.
SELECT entrega_id, cells AS header
FROM csv_lines
WHERE posicion = 1 AND list_contains(cells, CASE fuente WHEN 'ventas' THEN 'venta_id' ELSE 'cliente_id' END)
