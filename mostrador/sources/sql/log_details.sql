-- One row per log line and key of its detail.
SELECT num_linea, split_part(token, ':', 1) AS clave, arg_max(token[strpos(token, ':') + 1:], place) AS valor
FROM (SELECT num_linea, unnest(resto) AS token, generate_subscripts(resto, 1) AS place FROM parsed_log)
WHERE contains(token, ':')
GROUP BY ALL
