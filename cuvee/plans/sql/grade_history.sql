-- Each grade's end as known at every load time of its sample, with equal neighbouring spans joined.
WITH stated AS (
    SELECT sample_id, measured_at, loaded_at, quality,
           row_number() OVER (PARTITION BY sample_id, measured_at ORDER BY loaded_at, quality) AS copy
    FROM wine_samples
    WHERE quality BETWEEN 0 AND 99
), grades AS (
    SELECT * FROM stated WHERE copy = 1
), moments AS (
    SELECT DISTINCT sample_id, loaded_at AS moment FROM grades
), ends AS (
    SELECT g.sample_id, g.quality, g.measured_at, m.moment, min(n.measured_at) AS valid_to
    FROM grades g
    JOIN moments m ON m.sample_id = g.sample_id AND m.moment >= g.loaded_at
    LEFT JOIN grades n ON n.sample_id = g.sample_id AND n.measured_at > g.measured_at AND n.loaded_at <= m.moment
    GROUP BY ALL
), steps AS (
    SELECT *, row_number() OVER own = 1 OR valid_to IS DISTINCT FROM lag(valid_to) OVER own AS changed
    FROM ends
    WINDOW own AS (PARTITION BY sample_id, measured_at ORDER BY moment)
)
SELECT sample_id, quality, measured_at AS valid_from, valid_to, moment AS known_from,
       lead(moment) OVER (PARTITION BY sample_id, measured_at ORDER BY moment) AS known_to
FROM steps
WHERE changed
