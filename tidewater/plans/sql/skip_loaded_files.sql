-- Dropped files (outside plot and thumbnail folders) whose path is not stored yet.
SELECT file_id, path FROM logger_files
WHERE NOT contains(path, 'ReceiverPlots') AND NOT contains(path, 'Thumbs')
  AND path NOT IN (SELECT file_s FROM store_meta WHERE file_s IS NOT NULL)
