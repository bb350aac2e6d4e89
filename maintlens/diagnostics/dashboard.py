"""Dashboards that assign letter grades to each server's maintenance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maintlens.diagnostics.scores import (
    TITLES,
    WEIGHTS,
    category_scores,
    grading_profiles,
    letter_grade,
    overall_score,
    apply_grading_profile,
)
from maintlens.diagnostics.thresholds import DEFAULT_THRESHOLDS, Thresholds
from maintlens.functions.basics import lookup, percent, sum_if
from maintlens.functions.text import format_template

_HEADLINES = {
    "COMPLETION": "Runs process {measure:0}% of the statistics they find.",
    "RELIABILITY": "{measure:0}% of the runs finish.",
    "SPEED": "An update takes {measure:1} seconds on average.",
    "WORKLOAD": "{measure:0}% of the updates have query workload data.",
}


def _grade_servers(run_metrics: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return one row per server with a gradable run, with a (measure, score, grade) struct per category."""

    def sum_gradable(column_name: str) -> Column:
        return sum_if("is_gradable", column_name)

    finished_count = F.count_if(F.col("is_gradable") & ~F.col("is_killed"))
    time_limit_pct = percent(
        F.count_if(F.col("stop_reason") == "TIME_LIMIT"), F.count("*")
    )
    server_metrics = (
        run_metrics.groupBy("server")
        .agg(
            F.avg("completion_pct").alias("COMPLETION"),
            percent(finished_count, F.count_if("is_gradable")).alias("RELIABILITY"),
            (
                F.try_divide(sum_gradable("update_ms"), sum_gradable("timed_updates"))
                / 1000
            ).alias("SPEED"),
            percent(sum_gradable("scored_updates"), sum_gradable("updates")).alias(
                "WORKLOAD"
            ),
            (time_limit_pct > thresholds.exhaustion_pct).alias("budget_capped"),
        )
        .filter(F.col("RELIABILITY").isNotNull())
    )
    scores = category_scores({name: F.col(name) for name in WEIGHTS})
    server_scores = server_metrics.withColumns(
        {f"score_{name}": score for name, score in scores.items()}
    )
    grade_structs = [
        F.struct(
            F.col(name).alias("measure"),
            F.col(f"score_{name}").alias("score"),
            letter_grade(f"score_{name}").alias("grade"),
        ).alias(name)
        for name in WEIGHTS
    ]
    return server_scores.select("server", "budget_capped", *grade_structs)


def executive_dashboard(
    run_metrics: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return five rows per server, four graded categories plus OVERALL, using the default weights.

    ``budget_capped`` flags a completion grade that reflects the time limit rather than the workload.
    """

    def build_category_struct(
        title: str, weight: int, measure: Column, score: Column
    ) -> Column:
        return F.struct(
            F.lit(title).alias("category"),
            F.lit(weight).alias("weight"),
            measure.alias("measure"),
            score.alias("score"),
        )

    scores = {name: F.col(f"{name}.score") for name in WEIGHTS}
    categories = [
        build_category_struct(
            TITLES[name], weight, F.col(f"{name}.measure"), scores[name]
        )
        for name, weight in WEIGHTS.items()
    ]
    overall = build_category_struct(
        "OVERALL",
        sum(WEIGHTS.values()),
        F.lit(None).cast("double"),
        overall_score(scores),
    )
    return (
        _grade_servers(run_metrics, thresholds)
        .select("server", "budget_capped", F.inline(F.array(overall, *categories)))
        .select(
            "server",
            "category",
            "weight",
            "measure",
            "score",
            letter_grade("score").alias("grade"),
            (F.col("budget_capped") & (F.col("category") == "COMPLETION")).alias(
                "budget_capped"
            ),
        )
    )


def management_dashboard(
    servers: DataFrame,
    run_metrics: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build the dashboard with plain-language headlines, applying each server's grade overrides and weights."""
    regraded = apply_grading_profile(
        _grade_servers(run_metrics, thresholds).join(
            grading_profiles(servers), "server", "left"
        )
    )
    overall = F.struct(
        F.lit("OVERALL").alias("category"),
        F.col("overall_score").alias("score"),
        F.coalesce(letter_grade("overall_score"), F.lit("-")).alias("grade"),
        F.lit("NORMAL").alias("state"),
        F.lit(100).alias("weight_pct"),
    )
    summaries = {
        name: format_template(template, measure=F.col(f"{name}.measure"))
        for name, template in _HEADLINES.items()
    }
    score_summary = format_template("Statistics maintenance scores {score} out of 100.")
    overall_summary = F.when(
        F.col("score").isNull(), "Every category is ignored."
    ).otherwise(score_summary)
    notes = {
        "COMPLETION": F.when(
            F.col("budget_capped"), "[!] budget-capped, not workload-complete"
        ),
        "OVERALL": F.when(F.col("overrides_active"), "[Overrides active]"),
    }
    headline = F.concat_ws(
        " ",
        lookup(
            "state",
            {
                "IGNORED": "[IGNORED]",
                "OVERRIDE": format_template("[OVERRIDE: {grade}]"),
            },
        ),
        lookup("category", {**summaries, "OVERALL": overall_summary}),
        lookup("category", notes),
    )
    return regraded.select("*", F.inline(F.array_prepend("regraded", overall))).select(
        "server",
        F.coalesce(lookup("category", TITLES), "category").alias("category"),
        "score",
        "grade",
        "state",
        "weight_pct",
        headline.alias("headline"),
    )
