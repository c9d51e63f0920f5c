WITH items AS (
    SELECT tienda, juego_id, plataforma, sum(stock) - max(umbral) - 1 AS margin
    FROM inventory_from_xml
    WHERE COLUMNS('^(tienda|juego_id|plataforma|stock|umbral)$') IS NOT NULL
    GROUP BY ALL
),
lots AS (
    SELECT *, sum(abs(margin)) OVER line AS finish, finish - abs(margin) AS start
    FROM items
    WINDOW line AS (PARTITION BY juego_id, plataforma, sign(margin) ORDER BY abs(margin) DESC, tienda)
)
SELECT juego_id, plataforma, spare.tienda AS origen, short.tienda AS destino,
       (least(spare.finish, short.finish) - greatest(spare.start, short.start))::BIGINT AS unidades
FROM lots spare
JOIN lots short USING (juego_id, plataforma)
WHERE spare.margin > 0 AND short.margin < 0 AND unidades > 0
