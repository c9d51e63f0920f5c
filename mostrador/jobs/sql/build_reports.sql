SELECT 'top_juegos' AS reporte, count(*) AS filas, coalesce(sum(total_unidades), 0)::BIGINT AS control
FROM report_top_games
UNION ALL SELECT 'categorias', count(*), coalesce(sum(num_ventas), 0)::BIGINT FROM report_categories
UNION ALL SELECT 'plataformas', count(*), coalesce(sum(stock_actual), 0)::BIGINT FROM report_platforms
UNION ALL SELECT 'ventas_mensuales', count(*), coalesce(sum(clientes_unicos), 0)::BIGINT FROM report_months
UNION ALL SELECT 'top_clientes', count(*), coalesce(sum(num_compras), 0)::BIGINT FROM report_top_customers
UNION ALL SELECT 'pago_membresia', count(*), coalesce(sum(frecuencia), 0)::BIGINT FROM report_payment_by_membership
UNION ALL SELECT 'stock_bajo', count(*), coalesce(sum(stock), 0)::BIGINT FROM report_low_stock
UNION ALL SELECT 'resumen_ejecutivo', count(*), coalesce(sum(total_ventas), 0)::BIGINT FROM report_summary
