-- The accepted data lines, with their file's header.
SELECT *
FROM csv_lines
JOIN csv_files USING (entrega_id)
WHERE posicion > 1 AND len(cells) = len(header)
