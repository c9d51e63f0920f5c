-- The sales after all deliveries, with money still decimal.
WITH changes AS (
    SELECT * EXCLUDE (recibido, entrega_id, posicion), month(fecha)::INTEGER AS mes, year(fecha)::INTEGER AS anio,
           quarter(fecha)::INTEGER AS trimestre, precio * cantidad AS total, entrega_id
    FROM delivered_sales
    WHERE venta_id IS NOT NULL AND precio > 0
    QUALIFY row_number() OVER (PARTITION BY venta_id ORDER BY recibido DESC, entrega_id DESC, posicion DESC) = 1
)
SELECT * FROM changes
UNION ALL
SELECT *, NULL FROM exact_sales ANTI JOIN changes USING (venta_id)
