WITH months AS (
    SELECT plataforma, anio, mes, anio * 12 + mes AS ordinal, coalesce(sum(total), 0) AS revenue
    FROM exact_sales
    WHERE fecha IS NOT NULL AND plataforma IS NOT NULL
    GROUP BY ALL
)
SELECT m.plataforma, m.anio, m.mes, m.revenue::DOUBLE AS ingresos,
       100 * (m.revenue - p.revenue)::DOUBLE / nullif(p.revenue, 0)::DOUBLE AS pct_vs_mes_anterior,
       100 * (m.revenue - y.revenue)::DOUBLE / nullif(y.revenue, 0)::DOUBLE AS pct_vs_anio_anterior,
       sum(m.revenue) OVER (PARTITION BY m.plataforma, m.anio ORDER BY m.mes)::DOUBLE AS acumulado_anio
FROM months m
LEFT JOIN months p ON p.plataforma = m.plataforma AND p.ordinal = m.ordinal - 1
LEFT JOIN months y ON y.plataforma = m.plataforma AND y.ordinal = m.ordinal - 12
