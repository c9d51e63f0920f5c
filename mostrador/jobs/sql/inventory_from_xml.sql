-- SQL has no XML parser: this holds for files in the stores' plain layout whose only defect is being cut short.
WITH files AS (
    SELECT archivo, regexp_replace(contenido, '(?s)<!--.*?-->', '', 'g') AS xml,
           regexp_extract(xml, '<inventario[^>]* fecha_actualizacion="([^"]*)"', 1) AS dia,
           nullif(regexp_extract(xml, '<inventario[^>]* tienda="([^"]*)"', 1), '') AS tienda
    FROM inventario
    WHERE regexp_matches(contenido, '</inventario>\s*$')
),
games AS (SELECT * EXCLUDE (xml), unnest(regexp_extract_all(xml, '(?s)<juego[ >].*?</juego>')) AS game FROM files),
entries AS (
    SELECT *, unnest(regexp_extract_all(game, '(?s)<plataforma[ >].*?</plataforma>')) AS entry FROM games
)
SELECT archivo,
       tienda,
       CASE WHEN regexp_full_match(dia, '\d{4}-\d\d-\d\d') AND dia >= '0001' THEN try_cast(dia AS DATE) END
           AS fecha_actualizacion,
       nullif(regexp_extract(game, '<juego id="([^"]*)"', 1), '') AS juego_id,
       nullif(regexp_extract(game, '<titulo>([^<]*)<', 1), '')
           .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"').replace('&amp;', '&') AS titulo_inv,
       nullif(regexp_extract(entry, '<plataforma nombre="([^"]*)"', 1), '') AS plataforma,
       try_cast(regexp_extract(entry, '<stock>\s*(-?\d+)\s*<', 1) AS BIGINT) AS stock,
       try_cast(regexp_extract(entry, '<precio>\s*(-?\d+(\.\d+)?)\s*<', 1) AS DOUBLE) AS precio_inv,
       try_cast(regexp_extract(entry, '<umbral_reposicion>\s*(-?\d+)\s*<', 1) AS BIGINT) AS umbral
FROM entries
