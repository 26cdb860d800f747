-- The chains that start at the regions.
SELECT * FROM walks WHERE top = 'regiones'
