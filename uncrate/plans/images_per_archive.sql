SELECT split_part(path, '::', 1) AS zipfile,
       count(DISTINCT CASE WHEN contains(path, '::') THEN substr(path, strpos(path, '::') + 2) END) AS n_images
FROM image_catalog
GROUP BY zipfile
