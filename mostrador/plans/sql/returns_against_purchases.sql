-- Each return with the same customer's latest purchase of that game and platform up to its day, and the units left.
WITH timeline AS (
    SELECT *,
           sum(cantidad) OVER (
               PARTITION BY cliente_id, juego_id, plataforma ORDER BY fecha, cantidad < 0, venta_id NULLS FIRST
           ) AS held
    FROM exact_sales
)
SELECT r.venta_id, r.fecha, r.cliente_id, r.juego_id, r.plataforma, (-r.total)::DOUBLE AS reembolso,
       p.venta_id AS compra_id, (r.fecha - p.fecha)::INTEGER AS dias,
       CASE WHEN r.cliente_id = 'C000000000' THEN 'mostrador'
            WHEN p.precio IS NULL THEN 'sin_compra'
            WHEN r.held < 0 THEN 'unidades_de_mas'
            WHEN r.precio > p.precio THEN 'reembolso_mayor'
            ELSE 'conforme' END AS estado
FROM timeline r
LEFT JOIN exact_sales p
    ON p.cliente_id = r.cliente_id AND p.juego_id = r.juego_id AND p.plataforma = r.plataforma
   AND p.fecha <= r.fecha AND p.cantidad > 0 AND p.cliente_id <> 'C000000000'
WHERE r.cantidad < 0
QUALIFY row_number() OVER (PARTITION BY r.venta_id ORDER BY p.fecha DESC, p.venta_id DESC NULLS LAST) = 1
