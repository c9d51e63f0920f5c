WITH members AS (
    SELECT cliente_id, date_trunc('month', fecha_registro)::DATE AS cohorte,
           count(*) OVER (PARTITION BY cohorte) AS size
    FROM customers_clean
    WHERE cliente_id IS NOT NULL AND fecha_registro IS NOT NULL
)
SELECT cohorte, date_diff('month', cohorte, fecha)::INTEGER AS meses, size AS clientes,
       count(DISTINCT cliente_id) AS activos, activos / size AS retencion, coalesce(sum(total), 0)::DOUBLE AS ingresos
FROM members
JOIN exact_sales USING (cliente_id)
WHERE fecha >= cohorte
GROUP BY cohorte, meses, size
