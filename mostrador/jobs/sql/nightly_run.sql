SELECT 'etl' AS etapa, 'ventas_enriquecidas' AS salida, count(*) AS filas FROM wide_sales
UNION ALL SELECT 'etl', 'inventario', count(*) FROM inventory_from_xml
UNION ALL SELECT 'etl', 'puntuaciones', count(*) FROM game_ratings
UNION ALL SELECT 'etl', 'actividad_logs', count(*) FROM log_customer_activity
UNION ALL SELECT 'reportes', reporte, filas FROM build_reports
UNION ALL SELECT 'documentos', coleccion, documentos FROM load_documents
