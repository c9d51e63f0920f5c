SELECT *
FROM (
    SELECT cliente_id, nombre, edad, genero, trim(distrito, ' ') AS distrito, fecha_registro,
           trim(nivel_membresia, ' ') AS nivel_membresia
    FROM clientes
)
QUALIFY row_number() OVER (
    PARTITION BY cliente_id ORDER BY nombre, edad, genero, distrito, fecha_registro, nivel_membresia
) = 1
