WITH compared AS (
    SELECT t.fecha, s.venta_id IS NOT NULL AS recorded,
           (t.fecha, t.cliente_id, t.juego_id, t.plataforma, t.precio, t.cantidad, t.metodo_pago, t.vendedor)
               IS NOT DISTINCT FROM
           (s.fecha, s.cliente_id, s.juego_id, s.plataforma, s.precio, s.cantidad, s.metodo_pago, s.vendedor) AS same
    FROM till_sales t
    LEFT JOIN exact_sales s ON s.venta_id = t.venta_id
)
SELECT fecha, count(*) AS ventas_tpv, count(*) FILTER (same) AS conformes,
       count(*) FILTER (recorded AND NOT same) AS distintas, count(*) FILTER (NOT recorded) AS pendientes
FROM compared
GROUP BY fecha
