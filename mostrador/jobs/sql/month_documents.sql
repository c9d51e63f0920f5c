SELECT m.*,
       [
           'Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre',
           'Noviembre', 'Diciembre'
       ][mes] AS nombre_mes,
       (
           SELECT titulo FROM wide_sales s WHERE s.anio = m.anio AND s.mes = m.mes AND titulo IS NOT NULL
           GROUP BY juego_id, titulo ORDER BY coalesce(sum(cantidad), 0) DESC, juego_id LIMIT 1
       ) AS juego_top,
       (
           SELECT categoria FROM wide_sales s WHERE s.anio = m.anio AND s.mes = m.mes AND categoria IS NOT NULL
           GROUP BY categoria ORDER BY coalesce(sum(cantidad), 0) DESC, categoria LIMIT 1
       ) AS categoria_top,
       (
           SELECT plataforma FROM wide_sales s WHERE s.anio = m.anio AND s.mes = m.mes AND plataforma IS NOT NULL
           GROUP BY plataforma ORDER BY coalesce(sum(cantidad), 0) DESC, plataforma LIMIT 1
       ) AS plataforma_top
FROM report_months m
WHERE anio IS NOT NULL
