WITH ok AS (
  SELECT page_id, collected_at, CAST(payload AS JSON) AS doc FROM issue_pages
  WHERE coalesce(json_valid(payload), false) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
    AND NOT list_contains(json_keys(CAST(payload AS JSON)), 'errors')
), repos AS (
  SELECT page_id, unnest(CAST(json_extract(doc, '$.data.organization.repositories.nodes') AS JSON[])) AS repo FROM ok
), nodes AS (
  SELECT page_id,
         json_extract_string(repo, '$.owner.login') || '/' || json_extract_string(repo, '$.name') AS repository,
         unnest(CAST(json_extract(repo, '$.issues.nodes') AS JSON[])) AS n
  FROM repos
), bodies AS (
  SELECT DISTINCT page_id, repository, TRY_CAST(json_extract(n, '$.number') AS INTEGER) AS issue_number,
         json_extract_string(n, '$.bodyText') AS body
  FROM nodes
), found AS (
  -- Unicode white space: ASCII space characters plus U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
  SELECT page_id, repository, issue_number,
         regexp_extract(body, '### Product Affected[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\n[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([^\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}][^\n]*)', 1) AS raw
  FROM bodies
)
SELECT page_id, repository, issue_number,
       nullif(regexp_replace(raw, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS product
FROM found
