WITH pages AS (
  SELECT 'deployments' AS kind, page_id, collected_at, payload FROM deployment_pages
  UNION ALL SELECT 'pull_requests', page_id, collected_at, payload FROM pull_request_pages
  UNION ALL SELECT 'issues', page_id, collected_at, payload FROM issue_pages
), judged AS (
  SELECT DISTINCT kind, page_id, collected_at, payload,
         CASE WHEN NOT coalesce(json_valid(payload), false) OR json_type(CAST(payload AS JSON)) <> 'OBJECT' THEN 'unparsable'
              WHEN list_contains(json_keys(CAST(payload AS JSON)), 'errors') THEN 'errors' END AS reason
  FROM pages
)
SELECT kind, page_id, collected_at, reason,
       CASE WHEN reason = 'errors' THEN json_extract_string(CAST(payload AS JSON), '$.errors[0].message') END AS error_message
FROM judged WHERE reason IS NOT NULL
