SELECT rowid, path, meta, collection, ingested_at
FROM image_catalog
