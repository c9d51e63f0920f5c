WITH viewed AS (
    SELECT actor, game, ts::DATE AS day, min(ts) AS viewed_at FROM game_events WHERE evento = 'VIEW_GAME' GROUP BY ALL
),
carted AS (
    SELECT *,
           (
               SELECT min(ts) FROM game_events e
               WHERE evento = 'ADD_CART' AND e.actor = v.actor AND e.game = v.game
                 AND ts::DATE = day AND ts >= viewed_at
           ) AS carted_at
    FROM viewed v
),
bought AS (
    SELECT *,
           EXISTS (
               SELECT 1 FROM game_events e
               WHERE evento = 'PURCHASE' AND e.actor = c.actor AND e.game = c.game
                 AND ts::DATE = day AND ts >= carted_at
           ) AS did_buy
    FROM carted c
)
SELECT game AS juego_id, count(*) AS vistos, count(carted_at) AS en_carrito, count(*) FILTER (did_buy) AS comprados,
       comprados / vistos AS conversion
FROM bought
GROUP BY game
