SELECT ts::DATE AS fecha, nivel, evento, count(*) AS lineas, count(*) FILTER (actor = 'SISTEMA') AS del_sistema,
       count(DISTINCT nullif(actor, 'SISTEMA')) AS clientes,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY ts::DATE) AS pct_dia
FROM parsed_log
GROUP BY ts::DATE, nivel, evento
