WITH ok AS (
  SELECT response_id, repository, collected_at, CAST(body AS JSON) AS doc FROM team_responses
  WHERE status_code = 200 AND coalesce(json_valid(body), false) AND json_type(CAST(body AS JSON)) = 'ARRAY'
), latest AS (
  SELECT repository, arg_max(doc, (collected_at, response_id)) AS doc FROM ok GROUP BY repository
)
SELECT repository,
       CASE WHEN json_array_length(doc) = 0 THEN NULL
            ELSE array_to_string(list_filter(list_transform(CAST(doc AS JSON[]), lambda x: json_extract_string(x, '$.name')), lambda y: y IS NOT NULL), ', ') END AS team
FROM latest
