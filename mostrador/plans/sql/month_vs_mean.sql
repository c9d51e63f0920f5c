WITH months AS (
    SELECT anio, mes, (coalesce(sum(total), 0) * 100)::HUGEINT AS cents
    FROM exact_sales
    WHERE fecha IS NOT NULL
    GROUP BY ALL
),
years AS (SELECT anio, sum(cents) AS all_cents, count(*) AS n, max(cents) AS peak FROM months GROUP BY ALL)
SELECT anio, mes, cents / 100 AS ingresos_mes, all_cents / n / 100 AS media_mensual,
       sign(cents * n - all_cents) * sign(all_cents)
           * ((2000 * abs(cents * n - all_cents) + abs(all_cents)) // nullif(2 * abs(all_cents), 0)) / 10
           AS pct_sobre_media,
       cents = peak AS es_pico
FROM months
JOIN years USING (anio)
