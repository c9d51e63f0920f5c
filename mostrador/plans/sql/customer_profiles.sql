WITH purchases AS (
    SELECT cliente_id, count(*) AS compras, sum(total) AS gasto, max(fecha) AS ultima_compra
    FROM wide_sales
    GROUP BY ALL
)
SELECT cliente_id, nivel_membresia, distrito, coalesce(compras, 0) AS compras, coalesce(gasto, 0)::DOUBLE AS gasto,
       ultima_compra,
       (
           SELECT categoria FROM wide_sales s WHERE s.cliente_id = c.cliente_id AND categoria IS NOT NULL
           GROUP BY categoria ORDER BY count(*) DESC, categoria LIMIT 1
       ) AS categoria_favorita,
       (
           SELECT plataforma FROM wide_sales s WHERE s.cliente_id = c.cliente_id AND plataforma IS NOT NULL
           GROUP BY plataforma ORDER BY count(*) DESC, plataforma LIMIT 1
       ) AS plataforma_favorita,
       (SELECT count(*) FROM resenas r WHERE r.cliente_id = c.cliente_id) AS resenas,
       coalesce(sesiones_log, 0) AS sesiones_log,
       coalesce(compras_en_log, 0) AS compras_en_log
FROM customers_clean c
LEFT JOIN purchases USING (cliente_id)
LEFT JOIN log_customer_activity USING (cliente_id)
WHERE cliente_id IS NOT NULL
