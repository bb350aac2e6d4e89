import pytest

from maintlens import cli
from tests.builders import at, append_table_file, update
from tests.support import values

# Dummy value for tests, not a real secret.
SEED = "test-seed"


@pytest.fixture
def data_dir(tmp_path):
    append_table_file(
        tmp_path,
        "command_log",
        [update("a", at(0), ms=ms, name=f"Db.dbo.T{ms}.s") for ms in (10, 20, 30)],
    )
    return str(tmp_path)


def test_every_command_has_help(capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main(["--help"])
    assert "maintenance_plan" in capsys.readouterr().out


def test_applies_threshold_options_and_saves_results(spark, data_dir):
    cli.main(
        [
            "top_tables",
            "--data-dir",
            data_dir,
            "--top-n",
            "2",
            "--save",
            f"{data_dir}/top",
            "--format",
            "json",
        ]
    )
    assert values(spark.read.json(f"{data_dir}/top"), "object_name") == ["t20", "t30"]


def test_options_are_parsed_by_parameter_type():
    parse = cli.build_parser().parse_args
    options = parse(
        [
            "table_workload_scores",
            "--data-dir",
            "d",
            "--top-plans",
            "none",
            "--as-of",
            "2025-03-29",
        ]
    )
    assert (options.top_plans, options.as_of, options.min_executions) == (
        None,
        at(0),
        100,
    )
    job_args = ["--data-dir", "d", "--output-dir", "o", "--as-of", "now"]
    assert parse(
        ["health_history_append", *job_args, "--days-ago", "7", "0"]
    ).days_ago == [7, 0]
    assert not parse(["server_diagnostic", *job_args, "--no-expert-mode"]).expert_mode


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (
            ["diagnostic_findings", "--repeated-failures", "0", "--as-of", "now"],
            "must be above 0",
        ),
        (["fleet_sweep_status"], "there is no"),
    ],
)
def test_rejects_invalid_options_and_missing_tables(
    spark, data_dir, capsys, arguments, complaint
):
    with pytest.raises(SystemExit, match="2"):
        cli.main(
            [*arguments, "--data-dir", data_dir, "--output-dir", f"{data_dir}/out"]
        )
    assert complaint in capsys.readouterr().err
