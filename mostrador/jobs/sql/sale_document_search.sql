SELECT *
FROM sale_documents
WHERE fecha BETWEEN '2024-11-25' AND '2024-12-05' AND plataforma = 'Orbe5'
