WITH observations AS (
    SELECT cliente_id, trim(nivel_membresia, ' ') AS nivel_membresia, recibido AS desde
    FROM delivered_customers
    QUALIFY row_number() OVER (PARTITION BY cliente_id, recibido ORDER BY entrega_id DESC, posicion DESC) = 1
    UNION ALL
    SELECT cliente_id, nivel_membresia, NULL FROM customers_clean
),
starts AS (
    SELECT *
    FROM observations
    WHERE cliente_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY cliente_id ORDER BY desde NULLS FIRST)
    QUALIFY row_number() OVER timeline = 1 OR nivel_membresia IS DISTINCT FROM lag(nivel_membresia) OVER timeline
)
SELECT cliente_id, (row_number() OVER timeline)::INTEGER AS version, nivel_membresia, desde,
       lead(desde) OVER timeline AS hasta
FROM starts
WINDOW timeline AS (PARTITION BY cliente_id ORDER BY desde NULLS FIRST)
