import pytest

from tests.comparison import assert_matches_sql
from tillcast.cli import build_parser, get_job_options, main
from tillcast.featurestore.sql import ENTITIES_BEFORE_CUTOFF
from tillcast.jobs import JOBS
from tillcast.models.search import Experiment


def parse_job_options(job_name, *args):
    return get_job_options(
        JOBS[job_name], vars(build_parser().parse_args([job_name, "data", *args]))
    )


def test_runs_job_and_saves_result(spark, sample_dir, work_dir):
    main(
        [
            "entities_before_cutoff",
            sample_dir,
            "--cutoff",
            "2023-01-01",
            "--save",
            work_dir,
        ]
    )
    expected_sql = ENTITIES_BEFORE_CUTOFF.replace("2024-12-01", "2023-01-01")
    assert_matches_sql(spark.read.parquet(work_dir), sample_dir, expected_sql)


def test_dataclass_fields_are_exposed_as_cli_options():
    options = parse_job_options(
        "retrain_best_model", "--max-depths", "2", "4", "--experiment-id", "x"
    )
    assert options == {"experiment": Experiment("x", max_depths=(2, 4))}


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)
