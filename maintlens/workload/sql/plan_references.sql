-- The distinct, fully named tables of each well-formed plan.
SELECT DISTINCT plan_id, server, is_forced, regexp_extract(tag, ' database="\[([^"]*)\]"', 1) AS database_name,
       regexp_extract(tag, ' schema="\[([^"]*)\]"', 1) AS schema_name,
       regexp_extract(tag, ' table="\[([^"]*)\]"', 1) AS object_name
FROM (
    SELECT *, lower(unnest(regexp_extract_all(plan_xml, '<Object [^>]*>'))).replace('&amp;', '&') AS tag
    FROM query_plans WHERE ends_with(plan_xml, '</ShowPlanXML>')
)
WHERE len(regexp_extract_all(tag, ' (database|schema|table)="')) = 3
