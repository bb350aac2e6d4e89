"""End-to-end planning pipeline, from the five input tables to each job's plan."""

from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maintlens.log.updates import parse_updates
from maintlens.plans import dry_run, qualification, sampling, scope, track_record
from maintlens.plans.jobs import resolve_jobs
from maintlens.workload.scores import (
    DEFAULT_SELECTION,
    METRICS,
    PlanSelection,
    compute_table_scores,
)
from maintlens.workspace import run_concurrently, materialize


@dataclass(frozen=True)
class PlanRules:
    """Qualification rules that apply in addition to each job's settings."""

    tiered: bool = field(
        default=False,
        metadata={"meaning": "adapt thresholds to table size where presets allow"},
    )
    drift_factor: float = field(
        default=qualification.DRIFT_FACTOR,
        metadata={
            "meaning": "table rows per covered row above which a filtered statistic has drifted"
        },
    )


DEFAULT_RULES = PlanRules()


@dataclass
class Planner:
    """Builds job plans. Update history is joined to each statistic once, before the fan-out to jobs."""

    maintenance_jobs: DataFrame
    stat_catalog: DataFrame
    command_log: DataFrame
    query_plans: DataFrame
    plan_runtime: DataFrame
    as_of: datetime
    selection: PlanSelection = DEFAULT_SELECTION
    rules: PlanRules = DEFAULT_RULES

    @cached_property
    def jobs(self) -> DataFrame:
        """All jobs with their effective settings."""
        return materialize(resolve_jobs(self.maintenance_jobs))

    def qualified(self) -> DataFrame:
        """Return the statistics that qualify for an update in each valid job."""
        return qualification.qualify(
            *self._scope_and_scores, self.as_of, self.rules.drift_factor
        )

    def plan(self) -> DataFrame:
        """Plan the priority pass for each valid job."""
        return dry_run.plan_jobs(sampling.with_sample_rates(self.qualified()))

    def mop_up(self) -> DataFrame:
        """Build the queue for each job with mop-up enabled. Jobs sorted by workload use that order here too."""
        in_scope, scores = self._scope_and_scores
        scored = qualification.with_workload_scores(
            in_scope.filter("mop_up_pass = 'Y'"), scores
        )
        workload_priority = F.when(
            F.col("sort_order") == "QUERY_STORE", F.col("workload_score")
        )
        qualifies = qualification.needs_update(self.as_of)
        return dry_run.plan_mop_up(
            sampling.with_sample_rates(scored), qualifies, precedence=workload_priority
        )

    @cached_property
    def _scope_and_scores(self) -> tuple[DataFrame, DataFrame]:
        valid_jobs = self.jobs.filter("valid")
        requested_metrics = valid_jobs.selectExpr("server", "query_store AS metric")
        score_args = (
            self.query_plans,
            self.plan_runtime,
            self.as_of,
            METRICS,
            self.selection,
            requested_metrics,
        )
        tasks = [
            lambda: materialize(
                scope.expand_job_requests(valid_jobs, self.stat_catalog)
            ),
            lambda: materialize(self._statistics()),
            lambda: materialize(compute_table_scores(*score_args)),
        ]
        requests, statistics, scores = run_concurrently(valid_jobs.sparkSession, tasks)
        in_scope = scope.candidate_scope(requests, statistics)
        return (
            qualification.with_tiered_thresholds(in_scope)
            if self.rules.tiered
            else in_scope
        ), scores

    def _statistics(self) -> DataFrame:
        statistics = scope.prepare_statistics(self.stat_catalog)
        return track_record.with_update_history(
            statistics, parse_updates(self.command_log), self.as_of
        )
