-- The servers' own findings.
SELECT call_id, sweep_id, server, concat(cell['severity']) AS severity, concat(cell['category']) AS category,
       concat(cell['finding']) AS finding, concat(cell['evidence']) AS evidence,
       concat(cell['recommendation']) AS recommendation, concat(cell['examplecall']) AS example_call
FROM answer_rows WHERE set_name = 'Recommendations'
