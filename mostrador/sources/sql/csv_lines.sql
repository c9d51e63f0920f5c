-- Every non-empty line of the delivered CSV files; cells is null if the line's quoting is broken.
WITH split AS (
    SELECT entrega_id, fuente, recibido,
           regexp_split_to_array(regexp_replace(contenido, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM entregas
    WHERE fuente IN ('ventas', 'clientes')
)
SELECT entrega_id, fuente, recibido, posicion::INTEGER AS posicion,
       CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN
           [
               nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
               FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1)
           ]
       END AS cells
FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS posicion FROM split)
WHERE line <> ''
