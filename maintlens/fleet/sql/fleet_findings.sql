-- Leaves out the recommendation.
SELECT * EXCLUDE (call_id, recommendation) FROM server_findings
UNION ALL
SELECT sweep_id, 'CROSS-SERVER', severity, category, finding, evidence, '' FROM cross_server_findings
