WITH changes AS (
    SELECT cliente_id, nombre, edad, genero, trim(distrito, ' ') AS distrito, fecha_registro,
           trim(nivel_membresia, ' ') AS nivel_membresia, entrega_id
    FROM delivered_customers
    WHERE cliente_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cliente_id ORDER BY recibido DESC, entrega_id DESC, posicion DESC) = 1
)
SELECT * FROM changes
UNION ALL
SELECT *, NULL FROM customers_clean ANTI JOIN changes USING (cliente_id)
