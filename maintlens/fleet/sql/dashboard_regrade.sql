WITH entry AS (
    SELECT server, list_name, place, upper(trim(sides[1], E' \t\r\n')) AS category,
           upper(trim(sides[2], E' \t\r\n')) AS value
    FROM (
        SELECT server, list_name, string_split(unnest(string_split(text, ',')), '=') AS sides,
               generate_subscripts(string_split(text, ','), 1) AS place
        FROM (UNPIVOT fleet_servers ON grade_overrides, grade_weights INTO NAME list_name VALUE text)
    )
    WHERE len(sides) = 2
), profile AS (
    SELECT server, category,
           arg_max(value, place) FILTER (list_name = 'grade_overrides' AND value IN ('A', 'B', 'C', 'D', 'F', 'IGNORE'))
               AS forced,
           (arg_max(value, place) FILTER (list_name = 'grade_weights' AND regexp_full_match(value, '\d{1,9}')))::BIGINT
               AS given
    FROM entry GROUP BY ALL
), collected AS (
    SELECT call_id, upper(cell['category']) AS title, arg_min(cell, row_num) AS cell
    FROM answer_rows WHERE set_name = 'Dashboard' GROUP BY ALL
), weighted AS (
    SELECT *, try_cast(cell['score'] AS INT) AS actual,
           if(forced = 'IGNORE', 0, coalesce(given, default_weight)) AS weight
    FROM (
        SELECT call_id, sweep_id, server, unnest(['COMPLETION', 'RELIABILITY', 'SPEED', 'WORKLOAD']) AS category,
               unnest(['COMPLETION', 'RELIABILITY', 'SPEED', 'WORKLOAD FOCUS']) AS title,
               unnest([30, 25, 20, 25]) AS default_weight
        FROM answers SEMI JOIN fleet_servers USING (server)
    )
    LEFT JOIN profile USING (server, category) LEFT JOIN collected USING (call_id, title)
)
SELECT sweep_id, server, category, if(weight = 0, 0, actual) AS score,
       if(weight = 0, '-', coalesce(forced, cell['grade'])) AS grade,
       CASE WHEN weight = 0 THEN 'IGNORED' WHEN forced IS NOT NULL THEN 'OVERRIDE' ELSE 'NORMAL' END AS state,
       floor(100 * weight / nullif(sum(weight) OVER answer, 0) + 0.5)::INT AS weight_pct,
       floor(sum(weight * actual) OVER answer / nullif(sum(weight) FILTER (actual IS NOT NULL) OVER answer,
           0) + 0.5)::INT
           AS overall_score,
       bool_or(forced IS NOT NULL OR given IS NOT NULL) OVER answer AS overrides_active
FROM weighted WINDOW answer AS (PARTITION BY call_id)
