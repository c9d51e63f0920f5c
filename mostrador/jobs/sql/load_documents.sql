SELECT coalesce(coleccion, reporte) AS coleccion, filas AS documentos
FROM build_reports
LEFT JOIN (
    VALUES ('top_juegos', 'analisis_juegos'),
           ('categorias', 'analisis_categorias'),
           ('plataformas', 'analisis_plataformas'),
           ('ventas_mensuales', 'reportes_mensuales'),
           ('top_clientes', 'perfil_clientes'),
           ('stock_bajo', 'alertas_inventario')
) AS renamed (reporte, coleccion) USING (reporte)
UNION ALL SELECT 'ventas_procesadas', count(*) FROM exact_sales
UNION ALL SELECT 'metadata_ejecucion', 1
