-- IRI objects of mapped-object files replaced through the closed redirect map.
WITH RECURSIVE content AS (
  SELECT line_id, file, line FROM statement_lines
  WHERE length(trim(line, ' ' || chr(9) || chr(10) || chr(13))) > 0
    AND NOT starts_with(trim(line, ' ' || chr(9) || chr(10) || chr(13)), '#')
), groups AS (
  SELECT line_id, file, line, regexp_matches(line, '^[ \t]*<([^>]*)>[ \t]*<([^>]*)>[ \t]*(?:(<[^>]*>)|("(?:[^"\\]|\\.)*")(@[a-zA-Z][a-zA-Z0-9-]*|\^\^<[^>]*>)?)[ \t]*(<[^>]*>)?[ \t]*\.[ \t]*$') AS ok,
    regexp_extract(line, '^[ \t]*<([^>]*)>[ \t]*<([^>]*)>[ \t]*(?:(<[^>]*>)|("(?:[^"\\]|\\.)*")(@[a-zA-Z][a-zA-Z0-9-]*|\^\^<[^>]*>)?)[ \t]*(<[^>]*>)?[ \t]*\.[ \t]*$', 1) AS g1, regexp_extract(line, '^[ \t]*<([^>]*)>[ \t]*<([^>]*)>[ \t]*(?:(<[^>]*>)|("(?:[^"\\]|\\.)*")(@[a-zA-Z][a-zA-Z0-9-]*|\^\^<[^>]*>)?)[ \t]*(<[^>]*>)?[ \t]*\.[ \t]*$', 2) AS g2,
    regexp_extract(line, '^[ \t]*<([^>]*)>[ \t]*<([^>]*)>[ \t]*(?:(<[^>]*>)|("(?:[^"\\]|\\.)*")(@[a-zA-Z][a-zA-Z0-9-]*|\^\^<[^>]*>)?)[ \t]*(<[^>]*>)?[ \t]*\.[ \t]*$', 3) AS g3, regexp_extract(line, '^[ \t]*<([^>]*)>[ \t]*<([^>]*)>[ \t]*(?:(<[^>]*>)|("(?:[^"\\]|\\.)*")(@[a-zA-Z][a-zA-Z0-9-]*|\^\^<[^>]*>)?)[ \t]*(<[^>]*>)?[ \t]*\.[ \t]*$', 4) AS g4,
    regexp_extract(line, '^[ \t]*<([^>]*)>[ \t]*<([^>]*)>[ \t]*(?:(<[^>]*>)|("(?:[^"\\]|\\.)*")(@[a-zA-Z][a-zA-Z0-9-]*|\^\^<[^>]*>)?)[ \t]*(<[^>]*>)?[ \t]*\.[ \t]*$', 5) AS g5, regexp_extract(line, '^[ \t]*<([^>]*)>[ \t]*<([^>]*)>[ \t]*(?:(<[^>]*>)|("(?:[^"\\]|\\.)*")(@[a-zA-Z][a-zA-Z0-9-]*|\^\^<[^>]*>)?)[ \t]*(<[^>]*>)?[ \t]*\.[ \t]*$', 6) AS g6
  FROM content
), parsed AS (
  SELECT line_id, file, line, ok,
    CASE WHEN ok THEN g1 END AS subject,
    CASE WHEN ok THEN g2 END AS predicate,
    CASE WHEN NOT ok THEN NULL WHEN g3 <> '' THEN substr(g3, 2, length(g3) - 2)
         ELSE replace(replace(replace(substr(g4, 2, length(g4) - 2), '\\', chr(1)), '\"', '"'), chr(1), '\') END AS value,
    CASE WHEN NOT ok OR g3 <> '' THEN NULL
         WHEN starts_with(g5, '^^') THEN substr(g5, 4, length(g5) - 4)
         WHEN starts_with(g5, '@') THEN 'http://www.w3.org/1999/02/22-rdf-syntax-ns#langString'
         ELSE 'http://www.w3.org/2001/XMLSchema#string' END AS datatype,
    CASE WHEN ok AND starts_with(g5, '@') THEN substr(g5, 2) END AS language,
    CASE WHEN ok AND g6 <> '' THEN substr(g6, 2, length(g6) - 2) END AS context
  FROM groups
), quads AS (
  SELECT * FROM parsed WHERE ok
), edges AS (
  SELECT subject AS source, min(value) AS target FROM (
    SELECT DISTINCT subject, value FROM quads
    WHERE starts_with(file, 'redirects_') AND predicate = 'http://kg.example/ontology/wikiPageRedirects'
  ) GROUP BY subject
), walk AS (
  SELECT source, target AS node, 1 AS steps FROM edges
  UNION ALL
  SELECT w.source, e.target, w.steps + 1 FROM walk w JOIN edges e ON e.source = w.node
  WHERE w.steps <= (SELECT count(*) FROM edges)
), ends AS (
  SELECT source, max(steps) AS steps FROM walk GROUP BY source
), closed AS (
  SELECT e.source, w.node AS target FROM ends e JOIN walk w ON w.source = e.source AND w.steps = e.steps
  WHERE e.steps <= (SELECT count(*) FROM edges)
)
SELECT q.line_id, q.subject, q.predicate, coalesce(c.target, q.value) AS value,
  CASE WHEN c.target IS NOT NULL THEN q.value END AS old_value
FROM quads q LEFT JOIN closed c ON q.datatype IS NULL AND c.source = q.value
WHERE starts_with(q.file, 'mappingbased_objects_')
