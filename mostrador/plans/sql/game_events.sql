-- Customers' views, carts and purchases, each with its game.
SELECT num_linea, ts, actor, evento, CASE WHEN evento = 'PURCHASE' THEN s.juego_id ELSE objeto END AS game
FROM parsed_log
LEFT JOIN exact_sales s ON s.venta_id = objeto
WHERE actor <> 'SISTEMA' AND evento IN ('VIEW_GAME', 'ADD_CART', 'PURCHASE') AND game IS NOT NULL
