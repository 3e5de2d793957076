SELECT count(DISTINCT rowid) AS rowids
FROM image_catalog
