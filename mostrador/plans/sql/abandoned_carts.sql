SELECT c.num_linea, ts, actor AS cliente_id, game AS juego_id, valor AS plataforma
FROM game_events c
LEFT JOIN log_details d ON d.num_linea = c.num_linea AND clave = 'plataforma'
WHERE evento = 'ADD_CART' AND NOT EXISTS (
    SELECT 1 FROM game_events p
    WHERE p.evento = 'PURCHASE' AND p.actor = c.actor AND p.game = c.game
      AND p.ts BETWEEN c.ts AND c.ts + INTERVAL 1800 SECOND
)
