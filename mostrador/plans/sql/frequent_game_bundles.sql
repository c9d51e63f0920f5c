WITH everyone AS (SELECT count(DISTINCT cliente_id) AS n, greatest(10, (n + 199) // 200) AS needed FROM ownership),
ones AS (
    SELECT * FROM ownership QUALIFY count(*) OVER (PARTITION BY juego_id) >= (SELECT needed FROM everyone)
),
twos AS (
    SELECT x.cliente_id, x.juego_id AS a, y.juego_id AS b
    FROM ones x JOIN ones y ON y.cliente_id = x.cliente_id AND y.juego_id > x.juego_id
    QUALIFY count(*) OVER (PARTITION BY x.juego_id, y.juego_id) >= (SELECT needed FROM everyone)
),
threes AS (
    SELECT x.*, y.b AS c
    FROM twos x JOIN twos y ON y.cliente_id = x.cliente_id AND y.a = x.a AND y.b > x.b
    QUALIFY count(*) OVER (PARTITION BY x.a, x.b, y.b) >= (SELECT needed FROM everyone)
),
fours AS (
    SELECT x.*, y.c AS d
    FROM threes x JOIN threes y ON y.cliente_id = x.cliente_id AND y.a = x.a AND y.b = x.b AND y.c > x.c
    QUALIFY count(*) OVER (PARTITION BY x.a, x.b, x.c, y.c) >= (SELECT needed FROM everyone)
)
SELECT juegos, len(juegos)::INTEGER AS tamano, count(*) AS clientes, count(*) / (SELECT n FROM everyone) AS soporte
FROM (SELECT [a, b] AS juegos FROM twos UNION ALL SELECT [a, b, c] FROM threes UNION ALL SELECT [a, b, c, d] FROM fours)
GROUP BY juegos
