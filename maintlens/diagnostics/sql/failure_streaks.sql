WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY server, run_label ORDER BY update_number)
            - row_number() OVER (PARTITION BY server, run_label, failed ORDER BY update_number) AS island
    FROM updates
), stretches AS (
    SELECT server, run_label, count(*) AS length, min(update_number) AS begins, arg_min(log_id, update_number) AS log_id
    FROM islands WHERE failed GROUP BY server, run_label, island
)
SELECT server, run_label, sum(length)::BIGINT AS failures, count(*) AS streaks, max(length) AS longest_streak,
       first(log_id ORDER BY length DESC, begins) AS first_log_id,
       longest_streak >= 3 AND stop_reason IS DISTINCT FROM 'CONSECUTIVE_FAILURES' AS elevated
FROM stretches JOIN runs USING (server, run_label) GROUP BY server, run_label, stop_reason
