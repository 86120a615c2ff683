SELECT d.*, r.team, r.product
FROM deployments d
LEFT JOIN repositories r ON r.name = d.repository
