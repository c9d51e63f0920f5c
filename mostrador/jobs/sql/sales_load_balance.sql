WITH booked AS (
    SELECT CASE WHEN intento > 1 THEN 'duplicada' WHEN fecha IS NULL THEN 'cargada_sin_fecha' ELSE 'cargada' END
               AS destino,
           precio, cantidad
    FROM priced_sales
    UNION ALL SELECT 'precio_nulo', precio, cantidad FROM ventas WHERE precio IS NULL
    UNION ALL SELECT 'precio_no_positivo', precio, cantidad FROM ventas WHERE precio <= 0
)
SELECT fates.destino, count(booked.destino) AS filas, coalesce(sum(cantidad), 0)::BIGINT AS unidades,
       coalesce(sum(precio::DECIMAL(28, 2) * cantidad), 0)::DOUBLE AS importe
FROM unnest(['precio_nulo', 'precio_no_positivo', 'duplicada', 'cargada_sin_fecha', 'cargada']) AS fates (destino)
LEFT JOIN booked ON booked.destino = fates.destino
GROUP BY ALL
