WITH assessed AS (
    SELECT call_id, try_cast(first(cell['score'] ORDER BY row_num) AS INT) AS score
    FROM answer_rows WHERE set_name = 'Dashboard' AND lower(cell['category']) = 'overall' GROUP BY call_id
)
SELECT sweep_id, server, called_at, score,
       lag(score) OVER (PARTITION BY server ORDER BY called_at, call_id) AS previous_score,
       score - previous_score AS score_change,
       CASE sign(score_change) WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' WHEN 0 THEN 'SAME' ELSE 'FIRST' END AS direction,
       row_number() OVER (PARTITION BY server ORDER BY called_at DESC, call_id DESC) AS recency
FROM answers JOIN assessed USING (call_id) WHERE score IS NOT NULL
