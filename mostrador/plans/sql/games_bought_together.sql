WITH owners AS (SELECT juego_id, count(*) AS n FROM ownership GROUP BY ALL),
pairs AS (
    SELECT a.juego_id, b.juego_id AS otro_juego_id, count(*) AS clientes
    FROM ownership a
    JOIN ownership b ON b.cliente_id = a.cliente_id AND b.juego_id <> a.juego_id
    GROUP BY ALL
)
SELECT p.juego_id,
       row_number() OVER (PARTITION BY p.juego_id ORDER BY clientes DESC, otro_juego_id)::INTEGER AS posicion,
       otro_juego_id, clientes, clientes / a.n AS confianza,
       confianza / (b.n / (SELECT count(DISTINCT cliente_id) FROM ownership)) AS afinidad
FROM pairs p
JOIN owners a ON a.juego_id = p.juego_id
JOIN owners b ON b.juego_id = p.otro_juego_id
QUALIFY posicion <= 5
