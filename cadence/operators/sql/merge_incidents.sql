WITH ok AS (
  SELECT page_id, collected_at, CAST(payload AS JSON) AS doc FROM issue_pages
  WHERE coalesce(json_valid(payload), false) AND json_type(CAST(payload AS JSON)) = 'OBJECT'
    AND NOT list_contains(json_keys(CAST(payload AS JSON)), 'errors')
), repo_lists AS (
  SELECT page_id, collected_at, CAST(json_extract(doc, '$.data.organization.repositories.nodes') AS JSON[]) AS rl FROM ok
), repos AS (
  SELECT page_id, collected_at, unnest(rl) AS repo, generate_subscripts(rl, 1) AS rp FROM repo_lists
), node_lists AS (
  SELECT page_id, collected_at, rp,
         json_extract_string(repo, '$.owner.login') || '/' || json_extract_string(repo, '$.name') AS repository,
         CAST(json_extract(repo, '$.issues.nodes') AS JSON[]) AS nl
  FROM repos
), nodes AS (
  SELECT page_id, collected_at, rp, repository, unnest(nl) AS n, generate_subscripts(nl, 1) AS np FROM node_lists
), obs AS (
  SELECT TRY_CAST(json_extract(n, '$.number') AS INTEGER) AS issue_number, repository,
         json_extract_string(n, '$.title') AS title,
         TRY_CAST(json_extract_string(n, '$.createdAt') AS TIMESTAMPTZ) AS created_at,
         TRY_CAST(json_extract_string(n, '$.closedAt') AS TIMESTAMPTZ) AS closed_at,
         lower(json_extract_string(n, '$.state')) AS state,
         coalesce(list_slice(list_transform(CAST(json_extract(n, '$.labels.nodes') AS JSON[]), lambda x: json_extract_string(x, '$.name')), 1, 20), CAST([] AS VARCHAR[])) AS labels,
         -- Product: first non-blank line after the form heading, Unicode white space stripped.
         nullif(regexp_replace(regexp_extract(json_extract_string(n, '$.bodyText'),
             '### Product Affected[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*\n[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]*([^\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}][^\n]*)', 1),
             '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS product,
         CASE WHEN coalesce(json_type(json_extract(n, '$.author')), 'NULL') = 'NULL' THEN 'unknown' ELSE json_extract_string(n, '$.author.login') END AS creator,
         json_extract_string(n, '$.url') AS url,
         collected_at, (collected_at, page_id, rp, np) AS ord
  FROM nodes
), labelled AS (
  SELECT *, list_transform(labels, lambda x: lower(x)) AS low FROM obs
), production AS (
  SELECT * FROM labelled
  WHERE (list_contains(low, 'incident') OR list_contains(low, 'production-incident'))
    AND (list_contains(low, 'production') OR list_contains(low, 'environment:production') OR list_contains(low, 'env:production'))
), kept AS (SELECT * FROM production), per_key AS (
  SELECT repository, issue_number,
         arg_max({'title': title, 'closed_at': closed_at, 'state': state, 'labels': labels, 'product': product,
                  'creator': creator, 'url': url, 'collected_at': collected_at}, ord) AS l,
         arg_min(created_at, ord) AS first_created
  FROM kept WHERE repository IS NOT NULL AND issue_number IS NOT NULL GROUP BY repository, issue_number
)
SELECT s.* FROM incidents s WHERE NOT EXISTS (SELECT 1 FROM per_key b WHERE b.repository = s.repository AND b.issue_number = s.issue_number)
UNION ALL
SELECT b.issue_number, b.repository, b.l.title, coalesce(s.created_at, b.first_created) AS created_at, b.l.closed_at, b.l.state,
       b.l.labels, b.l.product, b.l.creator, b.l.url, b.l.collected_at
FROM per_key b LEFT JOIN incidents s ON s.repository = b.repository AND s.issue_number = b.issue_number
