-- The valid log lines; resto lists the tokens after the event.
WITH split AS (
    SELECT num_linea, try_cast(linea[2:20] AS TIMESTAMP) AS ts, regexp_extract_all(linea[22:], '[^ \t]+') AS tokens
    FROM logs_tienda
    WHERE regexp_matches(linea, '^\[\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\][ \t]') AND linea >= '[0001'
)
SELECT num_linea, ts, tokens[1] AS nivel, tokens[2] AS actor, tokens[3] AS evento,
       CASE WHEN NOT contains(tokens[4], ':') THEN tokens[4] END AS objeto,
       tokens[4:] AS resto
FROM split
WHERE ts IS NOT NULL AND len(tokens) >= 3
