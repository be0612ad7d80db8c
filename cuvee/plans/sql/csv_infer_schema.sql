-- Type of each column of each delivery, as a type-inferring reader gives it.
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
),
header_pos AS (
  SELECT file_id, n_columns,
    CAST(generate_subscripts(header_cells, 1) - 1 AS INTEGER) AS position,
    unnest(header_cells) AS cell
  FROM status
),
body AS (
  SELECT l.file_id, s.n_columns,
    string_split(regexp_replace(l.line, '\r$', ''), ';') AS cells
  FROM file_lines l JOIN status s ON l.file_id = s.file_id
  WHERE l.line_no > 1 AND trim(regexp_replace(l.line, '\r$', '')) <> ''
),
cell_rows AS (
  SELECT file_id, n_columns, CAST(generate_subscripts(cells, 1) - 1 AS INTEGER) AS position,
    unnest(cells) AS cell
  FROM body
),
vals AS (
  SELECT file_id, position, trim(cell) AS v FROM cell_rows
  WHERE position < n_columns AND trim(cell) <> ''
),
per_col AS (
  SELECT file_id, position,
    bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS all_int,
    bool_and(regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL) AS all_long,
    bool_and(regexp_full_match(v, '([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?NaN|[+-]?Infinity)')) AS all_number
  FROM vals GROUP BY file_id, position
)
SELECT h.file_id, h.position,
  regexp_replace(replace(h.cell, chr(65279), ''), '^[ "]+|[ "]+$', '', 'g') AS header,
  CASE WHEN p.all_int THEN 'int' WHEN p.all_long THEN 'bigint'
       WHEN p.all_number THEN 'double' ELSE 'string' END AS inferred_type
FROM header_pos h LEFT JOIN per_col p ON h.file_id = p.file_id AND h.position = p.position
