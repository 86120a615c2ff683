WITH released AS (
  SELECT commit_sha, min(created_at) AS released_at FROM deployments
  WHERE lower(rtrim(environment)) = 'production' AND lower(rtrim(status)) = 'success' AND commit_sha IS NOT NULL GROUP BY commit_sha
), timed AS (
  SELECT p.repository, r.released_at,
         date_diff('minute', timezone('UTC', first_commit_date), timezone('UTC', created_at)) AS coding,
         date_diff('minute', timezone('UTC', created_at), timezone('UTC', merged_at)) AS review,
         date_diff('minute', timezone('UTC', merged_at), timezone('UTC', released_at)) AS release,
         date_diff('minute', timezone('UTC', coalesce(first_commit_date, created_at)), timezone('UTC', released_at)) AS total
  FROM pull_requests p LEFT JOIN released r ON r.commit_sha = p.merge_commit_sha
)
SELECT repository, count(*) AS prs, count(released_at) AS released_prs, quantile_cont(coding, 0.5) / 60.0 AS coding_hours,
       quantile_cont(review, 0.5) / 60.0 AS review_hours, quantile_cont(release, 0.5) / 60.0 AS release_hours,
       quantile_cont(total, 0.5) / 60.0 AS total_hours
FROM timed GROUP BY repository
