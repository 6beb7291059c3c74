"""Tests for the CLI and for resuming interrupted pipelines."""

import pytest

from flatcast import cli
from flatcast.plans.chains import Project
from tests.support import append_part_file, day, sale


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "job_session", lambda _: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "options" in capsys.readouterr().out


def test_options_use_job_parameter_types_and_defaults():
    line = "run-extracts-to-scenario-prices --extract-paths a b --project-path p --start 2025-05-01 --depth 3 --resume"
    options = vars(cli.build_parser().parse_args(line.split()))
    assert options.pop("job").__name__ == "run_extracts_to_scenario_prices"
    explicit_options = {
        "extract_paths": ["a", "b"],
        "project_path": "p",
        "start": day("2025-05"),
        "depth": 3,
        "resume": True,
    }
    assert options == explicit_options | {"trees": 100, "multiline": True}


@pytest.mark.parametrize(
    "line",
    [
        "rescore-log --log-path log --model-path model --output-path log/",
        "ingest-extracts --extract-paths old new --cleaned-path cleaned --csv-path new",
    ],
)
def test_rejects_output_path_equal_to_input_path(line, capsys):
    with pytest.raises(SystemExit):
        cli.main(line.split())
    assert "same path" in capsys.readouterr().err


def test_runs_job_with_cli_options(spark, run, tmp_path):
    cleaned_path = append_part_file(tmp_path / "cleaned", [sale()])
    run(
        "build-feature-table",
        "--cleaned-path",
        cleaned_path,
        "--features-path",
        tmp_path / "features",
        "--age-year",
        2000,
    )
    assert spark.read.parquet(str(tmp_path / "features")).first().flat_age == 10


def test_runs_named_query_from_cli(spark, run, sample_dir, tmp_path):
    run(
        "run-query",
        "--name",
        "storey_bounds",
        "--data-path",
        sample_dir,
        "--output-path",
        tmp_path,
    )
    assert spark.read.parquet(str(tmp_path)).columns == [
        "min_storey",
        "max_storey",
        "n_midpoints",
    ]
    with pytest.raises(SystemExit, match="Choose from"):
        run("run-query", "--name", "unknown", "--data-path", sample_dir)


def test_pipeline_resumes_from_first_incomplete_or_changed_step(spark, tmp_path):
    completed_steps, failing_steps = [], set()

    def job(_spark, name):
        if name in failing_steps:
            raise OSError(name)
        completed_steps.append(name)

    project = Project(spark, str(tmp_path))
    steps = [(job, name) for name in "abc"]
    project.run(steps, resume=True)
    failing_steps.add("b")
    with pytest.raises(OSError):
        project.run(steps, resume=False)
    failing_steps.clear()
    project.run(steps, resume=True)
    project.run(steps, resume=True)
    project.run([(job, name) for name in "aXc"], resume=True)
    assert completed_steps == [*"abc", "a", *"bc", *"Xc"]
