-- The stream loader ends with the same rows as the batch load.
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
,
dl AS (
  SELECT l.file_id, l.line_no, l.line, s.data_role, s.is_first, s.accepted, s.n_columns,
    list_transform(string_split(regexp_replace(l.line, '\r$', ''), ';'),
      lambda c: regexp_replace(c, '^[ "]+|[ "]+$', '', 'g')) AS cells
  FROM file_lines l JOIN status s ON l.file_id = s.file_id
  WHERE l.line_no > 1 AND trim(regexp_replace(l.line, '\r$', '')) <> ''
),
parsed AS (
  SELECT *,
    list_transform(cells[1:11],
      lambda c: CASE WHEN regexp_full_match(c, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(c AS DOUBLE))
                THEN TRY_CAST(c AS DOUBLE) END) AS v,
    CASE WHEN data_role <> 'unlabelled'
          AND regexp_full_match(cells[12], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND TRY_CAST(cells[12] AS DOUBLE) = floor(TRY_CAST(cells[12] AS DOUBLE))
          AND TRY_CAST(cells[12] AS DOUBLE) BETWEEN 0 AND 99
         THEN CAST(TRY_CAST(cells[12] AS DOUBLE) AS INTEGER) END AS grade
  FROM dl
),
classified AS (
  SELECT *,
    CASE WHEN NOT is_first THEN 'repeat'
         WHEN NOT accepted THEN 'file_rejected'
         WHEN len(cells) <> n_columns THEN 'wrong_width'
         WHEN len(v) < 11 OR list_count(v) < 11 THEN 'bad_number'
         WHEN data_role <> 'unlabelled' AND grade IS NULL THEN 'bad_label'
         ELSE 'kept' END AS outcome
  FROM parsed
)
SELECT file_id, line_no, data_role,
  v[1] AS fixed_acidity,
  v[2] AS volatile_acidity,
  v[3] AS citric_acid,
  v[4] AS residual_sugar,
  v[5] AS chlorides,
  v[6] AS free_sulfur_dioxide,
  v[7] AS total_sulfur_dioxide,
  v[8] AS density,
  v[9] AS ph,
  v[10] AS sulphates,
  v[11] AS alcohol,
  grade AS quality
FROM classified
WHERE outcome = 'kept'
