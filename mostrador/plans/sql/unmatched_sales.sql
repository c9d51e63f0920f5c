SELECT venta_id, motivo, cliente_id, juego_id, plataforma, total
FROM (
    SELECT 'sin_cliente' AS motivo, * FROM sales_clean ANTI JOIN clientes USING (cliente_id)
    UNION ALL
    SELECT 'sin_juego', * FROM sales_clean ANTI JOIN catalogo_juegos USING (juego_id)
    UNION ALL
    SELECT 'sin_plataforma', *
    FROM sales_clean SEMI JOIN catalogo_juegos USING (juego_id) ANTI JOIN listings USING (juego_id, plataforma)
)
