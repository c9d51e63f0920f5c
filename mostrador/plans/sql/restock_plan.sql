WITH shelved AS (
    SELECT juego_id, plataforma, coalesce(sum(stock), 0)::BIGINT AS stock, coalesce(sum(umbral), 0)::BIGINT AS umbral
    FROM inventory_from_xml
    WHERE juego_id IS NOT NULL AND plataforma IS NOT NULL
    GROUP BY ALL
),
demand AS (
    SELECT juego_id, plataforma, sum(cantidad) AS units
    FROM exact_sales
    WHERE DATE '2024-12-31' - fecha BETWEEN 0 AND 29
    GROUP BY ALL
)
SELECT shelved.*, coalesce(units, 0)::BIGINT AS unidades_30d,
       CASE WHEN units > 0 THEN 30 * stock / units END AS dias_cobertura,
       greatest(unidades_30d + umbral - stock, 0) AS pedido
FROM shelved
LEFT JOIN demand USING (juego_id, plataforma)
