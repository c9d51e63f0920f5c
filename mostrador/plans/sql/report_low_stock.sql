SELECT tienda, juego_id, titulo_inv AS titulo, plataforma, stock, umbral, precio_inv AS precio
FROM inventory_from_xml
WHERE stock <= umbral
ORDER BY stock
