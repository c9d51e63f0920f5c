WITH RECURSIVE accounts AS (
    SELECT cliente_id, nullif(lower(trim(email, ' ')), '') AS mail, nullif(lower(trim(nombre, ' ')), '') AS name,
           nullif(lower(trim(distrito, ' ')), '') AS district
    FROM clientes
    WHERE cliente_id IS NOT NULL
),
links AS (
    SELECT a.cliente_id AS one, b.cliente_id AS other FROM accounts a JOIN accounts b USING (mail)
    UNION
    SELECT a.cliente_id, b.cliente_id FROM accounts a JOIN accounts b USING (name, district)
),
reached (cliente_id, account) AS (
    SELECT cliente_id, cliente_id FROM accounts
    UNION
    SELECT cliente_id, other FROM reached JOIN links ON one = account
)
SELECT cliente_id, min(account) AS persona_id, count(*) AS cuentas
FROM reached
GROUP BY cliente_id
