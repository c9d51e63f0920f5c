WITH texts AS (
    SELECT recibido, entrega_id, posicion,
           cells[list_position(header, 'venta_id')] AS venta_id,
           trim(cells[list_position(header, 'fecha')], ' ') AS fecha,
           cells[list_position(header, 'cliente_id')] AS cliente_id,
           cells[list_position(header, 'juego_id')] AS juego_id,
           cells[list_position(header, 'plataforma')] AS plataforma,
           trim(cells[list_position(header, 'precio')], ' ') AS precio,
           trim(cells[list_position(header, 'cantidad')], ' ') AS cantidad,
           cells[list_position(header, 'metodo_pago')] AS metodo_pago,
           cells[list_position(header, 'vendedor')] AS vendedor
    FROM csv_records
    WHERE fuente = 'ventas'
)
SELECT * REPLACE (
    CASE WHEN regexp_full_match(fecha, '\d{4}-\d\d-\d\d') AND fecha >= '0001' THEN try_cast(fecha AS DATE) END AS fecha,
    CASE WHEN regexp_full_match(precio, '-?\d{1,16}(\.\d{1,2})?') THEN precio::DECIMAL(28, 2) END AS precio,
    CASE WHEN regexp_full_match(cantidad, '-?\d{1,9}') THEN cantidad::INTEGER END AS cantidad
)
FROM texts
