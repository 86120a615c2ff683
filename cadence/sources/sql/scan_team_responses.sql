WITH ok AS (
  SELECT response_id, repository, collected_at, CAST(body AS JSON) AS doc FROM team_responses
  WHERE status_code = 200 AND coalesce(json_valid(body), false) AND json_type(CAST(body AS JSON)) = 'ARRAY'
), teams AS (
  SELECT response_id, repository, collected_at, unnest(range(CAST(json_array_length(doc) AS BIGINT))) AS position, doc FROM ok
)
SELECT response_id, repository, collected_at, CAST(position AS INTEGER) AS position,
       json_extract_string(doc, '$[' || position || '].name') AS team_name,
       json_extract_string(doc, '$[' || position || '].slug') AS slug,
       json_extract_string(doc, '$[' || position || '].permission') AS permission
FROM teams
