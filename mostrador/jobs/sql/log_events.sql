SELECT num_linea, ts, nivel, actor, evento, objeto, coalesce(detalle, []) AS detalle
FROM parsed_log
LEFT JOIN (
    SELECT num_linea, list({'clave': clave, 'valor': valor} ORDER BY clave) AS detalle FROM log_details GROUP BY ALL
) USING (num_linea)
