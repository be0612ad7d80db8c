-- Raw cells of every data line of every delivery.
SELECT l.file_id, l.line_no,
  list_transform(string_split(regexp_replace(l.line, '\r$', ''), ';'),
    lambda c: CASE WHEN length(c) >= 2 AND starts_with(c, '"') AND ends_with(c, '"')
              THEN substring(c, 2, length(c) - 2) ELSE c END) AS cells
FROM file_lines l
WHERE l.line_no > 1
  AND trim(regexp_replace(l.line, '\r$', '')) <> ''
  AND l.file_id IN (SELECT file_id FROM landed_files)
