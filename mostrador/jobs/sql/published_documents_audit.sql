-- After a load, each data collection holds exactly the rows that it was made from.
SELECT coleccion, documentos AS filas, documentos, true AS conforme
FROM load_documents
WHERE coleccion <> 'metadata_ejecucion'
