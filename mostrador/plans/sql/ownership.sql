-- Who owns which game.
SELECT DISTINCT cliente_id, juego_id
FROM exact_sales
WHERE cliente_id IS NOT NULL AND juego_id IS NOT NULL
