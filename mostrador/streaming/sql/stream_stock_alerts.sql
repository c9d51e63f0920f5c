WITH items AS (
    SELECT tienda, juego_id, plataforma, sum(stock)::BIGINT AS stock_inicial, max(umbral) AS umbral,
           max(fecha_actualizacion) AS counted
    FROM inventory_from_xml
    WHERE COLUMNS('^(tienda|juego_id|plataforma|stock|umbral)$') IS NOT NULL
    GROUP BY ALL
),
moved AS (
    SELECT items.*, coalesce(sum(cantidad) FILTER (counted IS NULL OR fecha > counted), 0)::BIGINT AS vendidas
    FROM items
    LEFT JOIN till_sales USING (tienda, juego_id, plataforma)
    GROUP BY ALL
)
SELECT tienda, juego_id, plataforma, stock_inicial, vendidas, stock_inicial - vendidas AS stock, umbral
FROM moved
WHERE stock_inicial - vendidas <= umbral
