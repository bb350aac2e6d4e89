-- Each timed parallel run with the earliest run that it can reach through overlaps.
WITH RECURSIVE links AS (
    SELECT server, unnest([first_run, second_run]) AS source, unnest([second_run, first_run]) AS target
    FROM overlapping_runs WHERE both_parallel
), reach AS (
    SELECT server, run_label, run_label AS reached FROM runs WHERE is_timed AND is_parallel
    UNION
    SELECT r.server, r.run_label, l.target FROM reach r JOIN links l ON l.server = r.server AND l.source = r.reached
)
SELECT c.server, c.run_label, arg_min(c.reached, r.run_number) AS first_run_label
FROM reach c JOIN runs r ON r.server = c.server AND r.run_label = c.reached
GROUP BY ALL
