SELECT path, replace(replace(path, 'file://', ''), 'file:', '') AS local FROM image_files
