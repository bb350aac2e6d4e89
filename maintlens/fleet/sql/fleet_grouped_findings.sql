WITH issue AS (
    SELECT sweep_id, upper(severity) AS severity, lower(category) AS category, lower(finding) AS finding,
           lower(recommendation) AS recommendation, lower(example_call) AS example_call, count(*) AS finding_count,
           string_agg(DISTINCT server, ', ' ORDER BY server) AS servers,
           count(DISTINCT nullif(lower(evidence), '')) AS distinct_evidence, max(nullif(lower(evidence), '')) AS text,
           list(server || ': ' || lower(evidence) ORDER BY server, lower(evidence)) FILTER (evidence <> '') AS lines
    FROM server_findings WHERE upper(severity) IN ('CRITICAL', 'WARNING', 'INFO') GROUP BY ALL
)
SELECT sweep_id, severity,
       row_number() OVER (
           PARTITION BY sweep_id, severity ORDER BY finding_count DESC, category, finding, recommendation, example_call
       ) AS issue_rank,
       * EXCLUDE (sweep_id, severity, text, lines),
       if(distinct_evidence > 1, array_to_string(lines[:20], chr(10)), text) AS evidence,
       if(distinct_evidence > 1, len(lines[21:]), 0) AS more_evidence
FROM issue
