SELECT row_number() OVER (ORDER BY path DESC, rowid) AS position,
       rowid,
       path,
       split_part(path, '::', 1) AS zipfile,
       CASE WHEN contains(path, '::') THEN substr(path, strpos(path, '::') + 2) END AS dcmfile
FROM image_catalog
