SELECT tienda, count(DISTINCT venta_id) AS mensajes, count(*) - mensajes AS reenvios,
       count(DISTINCT venta_id) FILTER (recibido > ts + INTERVAL 3600 SECOND) AS tardios,
       max(epoch_us(recibido) - epoch_us(ts)) / 1000000 AS retraso_max_seg
FROM ventas_tpv
GROUP BY tienda
