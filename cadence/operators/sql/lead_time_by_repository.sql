WITH pairs AS (
  SELECT p.repository, p.pr_number,
         date_diff('minute', timezone('UTC', coalesce(p.first_commit_date, p.created_at)), timezone('UTC', d.created_at)) AS m
  FROM pull_requests p JOIN deployments d ON d.commit_sha = p.merge_commit_sha
), m AS (
  SELECT repository, count(DISTINCT pr_number) AS deployed, quantile_cont(m, 0.5) / 60.0 AS h FROM pairs GROUP BY repository
), r AS (SELECT repository, count(DISTINCT pr_number) AS prs FROM pull_requests GROUP BY repository)
SELECT r.repository, CAST(r.prs AS BIGINT) AS prs, CAST(coalesce(m.deployed, 0) AS BIGINT) AS deployed_prs, m.h AS median_lead_time_hours,
       CASE WHEN m.h IS NULL THEN 'No Data' WHEN m.h < 24 THEN 'Elite' WHEN m.h < 168 THEN 'High' WHEN m.h < 720 THEN 'Medium' ELSE 'Low' END AS tier
FROM r LEFT JOIN m USING (repository)
ORDER BY median_lead_time_hours ASC NULLS LAST, r.repository
