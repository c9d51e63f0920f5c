WITH shelved AS (
    SELECT tienda, juego_id, plataforma, min(titulo_inv) AS titulo, min(precio_inv) AS precio
    FROM inventory_from_xml
    WHERE stock IS NOT NULL AND umbral IS NOT NULL
    GROUP BY ALL
)
SELECT 'reportes_mensuales' AS coleccion, *
FROM stream_monthly_report
UNION ALL BY NAME
SELECT 'alertas_inventario' AS coleccion, tienda, juego_id, titulo, plataforma, stock, umbral, precio
FROM stream_stock_alerts
JOIN shelved USING (tienda, juego_id, plataforma)
