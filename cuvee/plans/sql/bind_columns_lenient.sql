-- Header binding of test deliveries, later columns kept by name.
WITH schema_names AS (
  SELECT ['fixed acidity', 'volatile acidity', 'citric acid', 'residual sugar', 'chlorides',
          'free sulfur dioxide', 'total sulfur dioxide', 'density', 'ph', 'sulphates', 'alcohol',
          'quality'] AS keys,
         ['fixed acidity', 'volatile acidity', 'citric acid', 'residual sugar', 'chlorides',
          'free sulfur dioxide', 'total sulfur dioxide', 'density', 'pH', 'sulphates', 'alcohol',
          'quality'] AS names
),
firsts AS (
  SELECT file_id FROM landed_files
  QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY landed_at, file_id) = 1
),
headers AS (
  SELECT file_id, string_split(regexp_replace(line, '\r$', ''), ';') AS cells
  FROM file_lines WHERE line_no = 1
),
status0 AS (
  SELECT d.file_id, d.file_path, d.data_role, d.landed_at,
    f.file_id IS NOT NULL AS is_first,
    coalesce(h.cells, CAST([] AS VARCHAR[])) AS header_cells
  FROM landed_files d
  LEFT JOIN firsts f ON d.file_id = f.file_id
  LEFT JOIN headers h ON d.file_id = h.file_id
),
status1 AS (
  SELECT *, CAST(len(header_cells) AS INTEGER) AS n_columns,
    list_transform(header_cells,
      lambda c: trim(replace(lower(replace(replace(c, chr(65279), ''), '"', '')), '_', ' '))) AS keys
  FROM status0
),
status2 AS (
  SELECT s.*,
    (SELECT min(r.i) FROM range(1, 13) r(i), schema_names n
      WHERE list_contains(s.keys[1:least(s.n_columns, 12)], n.keys[r.i])
        AND coalesce(s.keys[r.i] <> n.keys[r.i], true)) AS mis_idx
  FROM status1 s
),
status AS (
  SELECT s.*, n.names[s.mis_idx] AS misplaced,
    CASE s.data_role
      WHEN 'training' THEN s.n_columns = 12
      WHEN 'validation' THEN s.n_columns = 12
      WHEN 'test' THEN s.n_columns >= 12
      WHEN 'unlabelled' THEN s.n_columns = 11
      ELSE false END AND s.mis_idx IS NULL AS accepted
  FROM status2 s, schema_names n
)
SELECT file_id, n_columns,
  CAST(greatest(n_columns - 12, 0) AS INTEGER) AS n_extra,
  CASE WHEN n_columns < 12 THEN 'wrong_width'
       WHEN misplaced IS NOT NULL THEN 'misplaced_name' ELSE 'bound' END AS status,
  CASE WHEN n_columns >= 12 THEN misplaced END AS misplaced,
  CASE WHEN n_columns > 12
       THEN list_transform(header_cells[13:n_columns],
              lambda c: regexp_replace(replace(c, chr(65279), ''), '^[ "]+|[ "]+$', '', 'g'))
       ELSE CAST([] AS VARCHAR[]) END AS extra_names
FROM status
WHERE data_role = 'test'
