-- Non-English mapped objects moved onto English IRIs through same-as links.
WITH content AS (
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
), tagged AS (
  SELECT *, regexp_extract(file, '_([A-Za-z-]+)\.[A-Za-z0-9.]+$', 1) AS wiki FROM quads
), en AS (SELECT resource_prefix AS p FROM wiki_sites WHERE wiki = 'en'),
links AS (
  SELECT t.wiki, t.subject, min(t.value) AS target FROM tagged t, en
  WHERE t.wiki <> 'en' AND starts_with(t.file, 'interlanguage_links_') AND t.predicate = 'http://www.w3.org/2002/07/owl#sameAs'
    AND t.datatype IS NULL AND starts_with(t.value, en.p)
  GROUP BY t.wiki, t.subject
), facts AS (
  SELECT t.*, w.resource_prefix AS lp FROM tagged t JOIN wiki_sites w ON w.wiki = t.wiki
  WHERE t.wiki <> 'en' AND starts_with(t.file, 'mappingbased_objects_')
), joined AS (
  SELECT f.*, s.target AS st, o.target AS ot,
    starts_with(f.subject, f.lp) AS sl, f.datatype IS NULL AND starts_with(f.value, f.lp) AS ol
  FROM facts f
  LEFT JOIN links s ON s.wiki = f.wiki AND s.subject = f.subject
  LEFT JOIN links o ON o.wiki = f.wiki AND o.subject = f.value AND f.datatype IS NULL
)
SELECT line_id, CASE WHEN sl THEN st ELSE subject END AS subject, predicate,
  CASE WHEN ol THEN ot ELSE value END AS value
FROM joined WHERE (NOT sl OR st IS NOT NULL) AND (NOT ol OR ot IS NOT NULL)
