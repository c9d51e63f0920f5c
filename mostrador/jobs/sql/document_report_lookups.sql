WITH answers (consulta, clave, valor, cuota_mercado_pct, place) AS (
    SELECT 'plataformas', plataforma, num_ventas::DOUBLE, cuota_mercado_pct, -num_ventas::DOUBLE FROM report_platforms
    UNION ALL SELECT 'juegos', juego_id, total_unidades, NULL, -total_unidades FROM report_top_games
    UNION ALL SELECT 'clientes', cliente_id, gasto_total, NULL, -gasto_total FROM report_top_customers
    UNION ALL SELECT 'alertas', juego_id, stock, NULL, stock FROM report_low_stock
    UNION ALL SELECT 'meses', strftime(make_date(anio, mes, 1), '%Y-%m'), ingresos_mes, NULL, mes FROM report_months
)
SELECT consulta, row_number() OVER (PARTITION BY consulta ORDER BY place, clave) AS posicion, clave, valor,
       cuota_mercado_pct
FROM answers
