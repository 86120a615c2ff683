SELECT * FROM deployments WHERE environment IN ('production', 'staging')
