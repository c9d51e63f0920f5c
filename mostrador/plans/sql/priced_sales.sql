-- The raw sales rows with a valid price; intento 1 is the row that cleaning keeps for its id.
SELECT *,
       row_number() OVER (
           PARTITION BY venta_id
           ORDER BY fecha, cliente_id, juego_id, plataforma, precio, cantidad, metodo_pago, vendedor
       ) AS intento
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(fecha, '\d{4}-\d\d-\d\d') AND fecha >= '0001'
             THEN try_cast(fecha AS DATE) END AS fecha
    )
    FROM ventas
    WHERE precio > 0
)
