WITH yielded (entrega_id, undated, unpriced) AS (
    SELECT entrega_id, fecha IS NULL, precio IS NULL FROM ingest_sales_csv
    UNION ALL SELECT entrega_id, fecha_registro IS NULL, false FROM ingest_customers_csv
    UNION ALL SELECT entrega_id, false, precio_base IS NULL FROM ingest_catalog_json
    UNION ALL
    SELECT entrega_id,
           CASE WHEN regexp_full_match(fecha, '\d{4}-\d\d-\d\d') AND fecha >= '0001' THEN try_cast(fecha AS DATE) END
               IS NULL,
           false
    FROM ingest_reviews_json
),
counts AS (
    SELECT entrega_id, count(*) AS records, count(*) FILTER (undated) AS undated, count(*) FILTER (unpriced) AS unpriced
    FROM yielded
    GROUP BY entrega_id
),
data_lines AS (SELECT entrega_id, count(*) - 1 AS lines FROM csv_lines JOIN csv_files USING (entrega_id) GROUP BY ALL)
SELECT entrega_id, fuente,
       lines IS NOT NULL OR entrega_id IN (SELECT entrega_id FROM json_files) AS legible,
       coalesce(records, 0) AS registros,
       coalesce(lines - coalesce(records, 0), 0) AS lineas_rechazadas,
       coalesce(undated, 0) AS sin_fecha,
       coalesce(unpriced, 0) AS sin_precio,
       nullif(first_value(entrega_id) OVER (PARTITION BY fuente, contenido ORDER BY recibido, entrega_id), entrega_id)
           AS copia_de
FROM entregas
LEFT JOIN counts USING (entrega_id)
LEFT JOIN data_lines USING (entrega_id)
