WITH texts AS (
    SELECT recibido, entrega_id, posicion,
           cells[list_position(header, 'cliente_id')] AS cliente_id,
           cells[list_position(header, 'nombre')] AS nombre,
           trim(cells[list_position(header, 'edad')], ' ') AS edad,
           cells[list_position(header, 'genero')] AS genero,
           cells[list_position(header, 'distrito')] AS distrito,
           trim(cells[list_position(header, 'fecha_registro')], ' ') AS dia,
           cells[list_position(header, 'nivel_membresia')] AS nivel_membresia
    FROM csv_records
    WHERE fuente = 'clientes'
)
SELECT recibido, entrega_id, posicion, cliente_id, nombre,
       CASE WHEN regexp_full_match(edad, '-?\d{1,9}') THEN edad::INTEGER END AS edad,
       genero, distrito,
       CASE WHEN regexp_full_match(dia, '\d{4}-\d\d-\d\d') AND dia >= '0001' THEN try_cast(dia AS DATE) END
           AS fecha_registro,
       nivel_membresia
FROM texts
