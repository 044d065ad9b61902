"""Test the CLI in-process, using the test suite's Spark session."""

from rubricate.cli import main
from rubricate.plans.catalog import JOBS
from rubricate.streaming.activity import HourlyActivity
from tests.builders import (
    make_timestamp,
    event,
    review,
    make_course_tables,
    values,
    write_rows,
)


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert all(name in stdout and job.__doc__ in stdout for name, job in JOBS.items())


def test_report_then_resume(make_dir, tmp_path, capsys):
    input_args = ["--input", make_dir(**make_course_tables())]
    report_args = [
        "report",
        *input_args,
        "--output",
        str(tmp_path),
        "--run-time",
        "2024-05-06T07:08:09",
    ]
    assert main([*report_args, "--assignment", "1", "99"]) == 1
    assert "unknown_assignment" in capsys.readouterr().err
    assert main([*report_args, "--given-scores"]) == 0
    assert main(report_args) == 1
    assert main(["resume", *input_args, f"{tmp_path}/2024-05-06T07-08-09"]) == 0
    assert capsys.readouterr().out.count("1 assignments written, 0 skipped") == 2
    assert len(list(tmp_path.glob("*/reports/**/part-*"))) == 3
    assert len(list(tmp_path.glob("*/index.csv/*.csv"))) == 1


def test_import_export_then_refresh_reports(make_dir, tmp_path, capsys):
    export_dir = make_dir(
        **make_course_tables(
            review_events=[event(1, "assigned", make_timestamp(hours=1), assessor=3)]
        )
    )
    assert (
        main(["import-export", "--input", export_dir, "--output", f"{tmp_path}/tables"])
        == 0
    )
    path_args = ["--input", f"{tmp_path}/tables", "--output", f"{tmp_path}/out"]
    for action in ("replaced", "kept"):
        assert main(["refresh", *path_args]) == 0
        assert capsys.readouterr().out.split() == ["1", action]


def test_import_pages_counts_unusable_files(spark, tmp_path, capsys):
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages/notes.txt").write_text("to do")
    path_args = ["--input", f"{tmp_path}/pages", "--output", f"{tmp_path}/out"]
    assert main(["import-pages", *path_args]) == 0
    assert "1 unusable" in capsys.readouterr().out


def test_missing_input_creates_no_run_directory(spark, tmp_path, capsys):
    assert (
        main(["report", "--input", f"{tmp_path}/nowhere", "--output", str(tmp_path)])
        == 1
    )
    assert "nowhere" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_run_writes_job_result(spark, make_dir, tmp_path):
    path_args = [
        "--input",
        make_dir(**make_course_tables()),
        "--output",
        f"{tmp_path}/result",
    ]
    assert main(["run", "count_assigned", *path_args]) == 0
    assert values(spark.read.parquet(f"{tmp_path}/result/count_assigned")) == [
        (1, 10, 1, 1)
    ]


def test_run_filters_by_scope_and_records_unknown_selections(spark, make_dir, tmp_path):
    reviews = [
        review(1, 2, course_id=c, assignment_id=a) for c in (1, 2, 3) for a in (10, 11)
    ]
    path_args = [
        "--input",
        make_dir(**make_course_tables(peer_reviews=reviews)),
        "--output",
        str(tmp_path),
    ]
    scope_args = "--course 1 --assignment 1 10 --assignment 2 11".split()
    assert (
        main(["run", "count_assigned", "report_detail", *path_args, *scope_args]) == 0
    )
    for job in ("count_assigned", "report_detail"):
        result_df = spark.read.parquet(f"{tmp_path}/{job}")
        assert values(result_df, "course_id", "assignment_id") == [
            (1, 10),
            (1, 11),
            (2, 11),
        ]
    unknown_df = spark.read.csv(f"{tmp_path}/unknown_choices.csv", header=True)
    assert values(unknown_df) == [
        ("2", "11", "unknown_assignment"),
        ("2", "11", "unknown_course"),
    ]


def test_run_merges_successive_batches_into_same_store(spark, make_dir, tmp_path):
    for run_index, assessor in enumerate((3, 4)):
        events = [
            event(run_index, "assigned", make_timestamp(hours=1), assessor=assessor)
        ]
        input_args = ["--input", make_dir(**make_course_tables(review_events=events))]
        output_args = [
            "--store",
            f"{tmp_path}/store",
            "--output",
            f"{tmp_path}/{run_index}",
        ]
        assert main(["run", "merge_review_events", *input_args, *output_args]) == 0
    merged_df = spark.read.parquet(f"{tmp_path}/1/merge_review_events")
    assert values(merged_df, "assessor_id") == [(1,), (3,), (4,)]


def test_stream_processes_backlog_one_file_per_batch(spark, tmp_path):
    for file_index in range(2):
        rows = [event(file_index, "assigned", make_timestamp(minutes=file_index))]
        write_rows(tmp_path / "inbox" / f"{file_index}.parquet", "review_events", rows)
    path_args = ["--inbox", f"{tmp_path}/inbox", "--output", f"{tmp_path}/job"]
    assert (
        main(["stream", "hourly-activity", *path_args, "--files-per-batch", "1"]) == 0
    )
    job = HourlyActivity(spark, f"{tmp_path}/job")
    assert values(job.result(), "assigned") == [(2,)]
    assert len(job.hours.commits()) == 2
