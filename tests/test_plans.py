from datetime import datetime, timedelta

from maintlens.plans import dry_run, jobs, qualification, queries, scope
from maintlens.plans.planner import PlanRules
from maintlens.sources.store import Publication
from tests.builders import NOW, at, append_table_file, frame, job, statistic, update
from tests.support import collect_by_key, plans_written, values


def resolve_job_rows(spark, rows):
    return jobs.resolve_jobs(frame(spark, "maintenance_jobs", rows))


def write_data_dir(path, job_rows, catalog, log=()):
    tables = {
        "maintenance_jobs": job_rows,
        "stat_catalog": catalog,
        "command_log": log,
        "query_plans": [],
        "plan_runtime": [],
    }
    for table, rows in tables.items():
        append_table_file(path, table, rows)
    return str(path)


def test_explicit_options_and_stop_times_override_presets(spark):
    rows = [
        job(1, preset=" "),
        job(2, preset="nightly ", sort_order=" rows", query_store=""),
        job(3, preset="WAREHOUSE"),
        job(4, time_limit=5, stop_by_time="00:00"),
        job(5, stop_by_time="23:45", start_at=datetime(2025, 4, 1, 23, 44, 0, 500_000)),
        *[
            job(6 + index, stop_by_time=text)
            for index, text in enumerate(["24:00", "4:00", "04:00\n", ""])
        ],
        job(10, query_store="LATENCY"),
    ]
    actual = collect_by_key(
        jobs.job_settings(resolve_job_rows(spark, rows)),
        "job_id",
        "valid",
        "budget_seconds",
        "sort_order",
        "query_store",
    )
    assert actual == {
        1: (True, 18000, "MODIFICATION_COUNTER", "OFF"),
        2: (True, 3600, "ROWS", "CPU"),
        3: (True, None, "ROWS", "OFF"),
        4: (True, 86400, "MODIFICATION_COUNTER", "OFF"),
        5: (True, 59, "MODIFICATION_COUNTER", "OFF"),
        **dict.fromkeys(range(6, 11), (False, None, None, None)),
    }


def test_database_selectors(spark):
    catalog = [
        statistic(1, "Master.s.t.a", is_system_database=True),
        statistic(2, "MASTER.s.t.b"),
        statistic(3, "SalesProd.s.t.a", in_availability_group=True),
        statistic(4, "Sales_Dev.s.t.a"),
        statistic(5, "userXdatabases.s.t.a", is_system_database=True),
        statistic(6, "OtherProd.s.t.a") | {"server": "s2"},
    ]
    selectors = [
        "user_databases, -%dev",
        "-USER_DATABASES,all_databases",
        "%prod%,,salesprod",
        "-master",
        None,
    ]
    selected_df = scope.select_databases(
        resolve_job_rows(
            spark,
            [
                job(index, database_list=selector)
                for index, selector in enumerate(selectors)
            ],
        ),
        frame(spark, "stat_catalog", catalog),
    )
    assert values(selected_df, "job_id", "database_name", "statistics") == [
        (0, "salesprod", 1),
        (1, "master", 2),
        (1, "userxdatabases", 1),
        (2, "salesprod", 1),
    ]


def test_direct_statistics_bypass_table_list_but_respect_exclusions(spark):
    catalog = [
        statistic(1, "Db.dbo.T.a"),
        statistic(2, "Db.dbo.T.XWA_Sys_1"),
        statistic(3, "Db.ops.T.a", has_cci=True),
        statistic(4, "Db.ops.T.b", is_stretched=True),
    ]
    rows = [
        job(
            1,
            statistics_list="DBO.T.A, dbo.t.a, dbo.t.xwa_sys_1",
            table_list="ops.t",
            exclude_statistics="_WA_Sys%",
        ),
        job(2, table_list="ops.T, dbo.%"),
        job(3, skip_cci=True, target_norecompute="both"),
    ]
    catalog = frame(spark, "stat_catalog", catalog)
    result_df = scope.candidate_scope(
        scope.expand_job_requests(resolve_job_rows(spark, rows), catalog),
        scope.prepare_statistics(catalog),
    )
    assert values(result_df, "job_id", "stat_id", "source") == [
        (1, 1, "DIRECT"),
        (2, 3, "DISCOVERY"),
        (3, 1, "DISCOVERY"),
        (3, 2, "DISCOVERY"),
    ]


def test_qualification_uses_modifications_since_last_logged_update(spark, tmp_path):
    catalog = [
        statistic(1, "Db.dbo.T.unchanged"),
        statistic(2, "Db.ops.T.unchanged"),
        statistic(3, "Db.dbo.T.reset", modification_counter=6000),
        statistic(4, "Db.dbo.T.new", modification_counter=None, last_updated=None),
        statistic(
            5,
            "Db.dbo.Empty.new",
            modification_counter=None,
            last_updated=None,
            table_rows=0,
        ),
        statistic(
            6,
            "Db.dbo.T.old",
            modification_counter=1,
            last_updated=NOW - timedelta(hours=100),
        ),
        statistic(
            7,
            "Db.dbo.T.drifted",
            modification_counter=1,
            stat_filter="x",
            row_count=1,
            unfiltered_rows=9,
        ),
    ]
    log = [
        update("a", at(0), name=f"DB.DBO.T.{name}", ModificationCounter=10_000)
        for name in ("unchanged", "reset")
    ]
    qualified_df = queries.candidate_qualification(
        spark, write_data_dir(tmp_path, [job(1, stale_hours=100)], catalog, log)
    )
    assert collect_by_key(qualified_df, "stat_id", "effective_counter", "reason") == {
        2: (10_000, "THRESHOLD"),
        3: (6000, "THRESHOLD"),
        4: (None, "NEVER_UPDATED"),
        6: (1, "STALE"),
    }


def test_dry_run_defers_updates_over_budget_and_summarizes_jobs(spark, tmp_path):
    durations = {"a": 50, "b": 70, "c]": 30, "d": 40}
    catalog = [
        statistic(
            index,
            f"Db.dbo.T.{name}",
            modification_counter=9000 - index,
            no_recompute=name == "c]",
        )
        for index, name in enumerate(durations)
    ]
    log = [
        update("a", at(0), ms=1000 * seconds, name=f"Db.dbo.T.{name}")
        for name, seconds in durations.items()
    ]
    rows = [
        job(1, time_limit=100, sample_percent=25),
        job(2, time_limit=100, batch_limit=1),
        job(3, preset="WAREHOUSE"),
        job(4, database_list="none"),
        job(5, preset="TURBO", stop_by_time="soon"),
    ]
    queries.maintenance_plan(
        spark, write_data_dir(tmp_path, rows, catalog, log), f"{tmp_path}/out"
    )
    publication = Publication(spark, tmp_path / "out")

    plan_df = publication.read(dry_run.PLAN)
    assert collect_by_key(
        plan_df.filter("job_id = 1"),
        "priority",
        "decision",
        "sequence_num",
        "start_offset_ms",
        "command",
    ) == {
        1: (
            "PLANNED",
            1,
            0,
            "UPDATE STATISTICS [Db].[dbo].[T] ([a]) WITH SAMPLE 25 PERCENT;",
        ),
        2: ("DEFERRED", None, None, None),
        3: (
            "PLANNED",
            2,
            50_000,
            "UPDATE STATISTICS [Db].[dbo].[T] ([c]]]) WITH SAMPLE 25 PERCENT, NORECOMPUTE;",
        ),
        4: ("DEFERRED", None, None, None),
    }
    assert collect_by_key(
        plan_df.filter("job_id > 1 AND priority = 1"), "job_id", "command"
    ) == {
        2: "UPDATE STATISTICS [Db].[dbo].[T] ([a]);",
        3: "UPDATE STATISTICS [Db].[dbo].[T] ([a]) WITH FULLSCAN;",
    }
    assert collect_by_key(
        publication.read(dry_run.JOB_SUMMARY),
        "job_id",
        "found",
        "planned",
        "remaining",
        "stop_reason",
    ) == {
        1: (4, 2, 2, "TIME_LIMIT"),
        2: (4, 1, 3, "BATCH_LIMIT"),
        3: (4, 4, 0, "COMPLETED"),
        4: (0, 0, 0, "NO_QUALIFYING_STATS"),
    }
    assert collect_by_key(
        publication.read(dry_run.INVALID_JOBS), "job_id", "invalid_options"
    ) == {5: ["preset", "stop_by_time"]}


def test_random_order_is_deterministic_across_rankings_and_plans(spark, tmp_path):
    catalog = [statistic(index, f"Db.dbo.T.s{index}") for index in range(30)]
    data_dir = write_data_dir(tmp_path, [job(1, sort_order="RANDOM")], catalog)
    ranks = collect_by_key(
        queries.candidate_rankings(spark, data_dir), "stat_id", "by_random"
    )
    assert list(ranks.values()) != sorted(ranks.values()) == list(range(1, 31))
    assert (
        collect_by_key(queries.maintenance_plan(spark, data_dir), "stat_id", "priority")
        == ranks
    )


def test_sample_rules_apply_in_order(spark, tmp_path):
    catalog = [
        statistic(1, "Db.dbo.Vital.slow"),
        statistic(2, "Db.dbo.T.slow", table_rows=None),
        statistic(3, "Db.dbo.T.huge", table_rows=250_000_001),
        statistic(4, "Db.dbo.T.vast", table_rows=10**12),
        statistic(5, "Db.dbo.T.known", table_rows=10**12),
    ]
    durations = {"Vital.slow": 60_001, "T.slow": 60_001, "T.known": 60_000}
    log = [
        update("a", at(0), ms=ms, name=f"Db.dbo.{name}")
        for name, ms in durations.items()
    ]
    options = {
        "long_running_minutes": 1,
        "first_time_cap_rows": 10**6,
        "critical_sample_percent": 80,
    }
    data_dir = write_data_dir(
        tmp_path,
        [job(1, preset="WAREHOUSE", critical_tables="%.vital", **options)],
        catalog,
        log,
    )
    assert collect_by_key(
        queries.sample_rate_plan(spark, data_dir), "stat_id", "rule", "rate"
    ) == {
        1: ("CRITICAL", 80),
        2: ("ADAPTIVE", 10),
        3: ("FIRST_TIME_CAP", 3),
        4: ("FIRST_TIME_CAP", 1),
        5: ("JOB", 100),
    }


def test_tiered_thresholds_grow_sublinearly_with_row_count(spark):
    row_counts = [
        0,
        500,
        501,
        10_000,
        10_001,
        100_000,
        100_001,
        1_000_000,
        1_000_001,
        10**10,
        None,
    ]
    catalog = [
        statistic(index, table_rows=count, modification_counter=4000)
        for index, count in enumerate(row_counts)
    ]
    result_df = qualification.tiered_thresholds(frame(spark, "stat_catalog", catalog))
    tiers, thresholds, qualifies = zip(
        *collect_by_key(result_df, "stat_id", "tier", "threshold", "qualifies").values()
    )
    assert tiers == (1, 1, 2, 2, 3, 3, 4, 4, 5, 5, None)
    assert thresholds == (
        500,
        500,
        501,
        2400,
        2401,
        10_000,
        10_001,
        31_623,
        31_623,
        3_162_278,
        None,
    )
    assert qualifies == (True,) * 5 + (False,) * 6


def test_qualification_applies_tiers_and_drift_factor_with_single_log_scan(
    spark, tmp_path
):
    catalog = [
        statistic(1, "Db.dbo.Small.s", table_rows=1000, modification_counter=600),
        statistic(2, "Db.dbo.Huge.s", table_rows=10**9, modification_counter=6000),
        statistic(
            3, "Db.dbo.Part.s", stat_filter="x > 1", row_count=100, unfiltered_rows=150
        ),
    ]
    job_rows = [
        job(1),
        job(2, preset="OLTP_LIGHT"),
        job(3, modification_threshold=5000),
    ]
    data_dir = write_data_dir(tmp_path, job_rows, catalog)
    with plans_written(spark) as spark_plans:
        queries.maintenance_plan(
            spark,
            data_dir,
            f"{tmp_path}/out",
            rules=PlanRules(tiered=True, drift_factor=1.4),
        )
    assert "".join(spark_plans).count("command_log.parquet") == 1
    plan_df = Publication(spark, tmp_path / "out").read(dry_run.PLAN)
    assert values(plan_df.filter("reason = 'THRESHOLD'"), "job_id", "stat_id") == [
        (1, 1),
        (2, 2),
        (3, 2),
    ]
    assert values(plan_df.filter("reason = 'FILTERED_DRIFT'"), "stat_id") == [3, 3, 3]


def test_mop_up_queue_is_published_with_commands_in_workload_order(spark, tmp_path):
    counters = {"Due": 9000, "Quiet": 90, "Busy": 9}
    catalog = [
        statistic(n, f"Db.dbo.{name}.s", modification_counter=counters[name])
        for n, name in enumerate(counters)
    ]
    data_dir = write_data_dir(
        tmp_path, [job(1, preset="NIGHTLY"), job(2, mop_up_pass="Y"), job(3)], catalog
    )
    plan_xml = '<Plan><Object Database="[Db]" Schema="[dbo]" Table="[Busy]"/></Plan>'
    append_table_file(
        tmp_path,
        "query_plans",
        [{"plan_id": 1, "server": "s1", "database_name": "Db", "plan_xml": plan_xml}],
    )
    append_table_file(
        tmp_path,
        "plan_runtime",
        [{"plan_id": 1, "last_execution_time": at(0), "executions": 500, "cpu_ms": 70}],
    )
    queries.maintenance_plan(spark, data_dir, f"{tmp_path}/out", with_mop_up=True)
    quiet_sql, busy_sql = (
        f"UPDATE STATISTICS [Db].[dbo].[{name}] ([s]);" for name in ("Quiet", "Busy")
    )
    queue = values(
        Publication(spark, tmp_path / "out").read(dry_run.MOP_UP),
        "job_id",
        "position",
        "command",
    )
    assert queue == [
        (1, 1, busy_sql),
        (1, 2, quiet_sql),
        (2, 1, quiet_sql),
        (2, 2, busy_sql),
    ]
