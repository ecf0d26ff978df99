"""End-to-end tests for the CLI commands, invoked as a scheduler would run them."""

from datetime import date

import pytest
from shopmetrics.cli import main
from shopmetrics.sources.parquet import silver_table
from tests.support import event, to_sorted_rows, write_csv, write_parquet

EVENTS = [
    event(),
    event(event_type="purchase"),
    event("2020-04-02 12:00:00", product_id=2),
    event("2020-04-31 12:00"),
]


def stub_model(prompt):
    """Stub a language model: echo the findings in the prompt, or return a fixed SQL query if there are none."""
    return (
        prompt.partition("Findings: ")[2]
        or "SELECT sum(total_revenue) FROM daily_product_metrics"
    )


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path`` and returns stdout with spaces removed."""
    write_csv(tmp_path / "landing" / "april.csv", EVENTS)

    def run_command(line, *extra_args, status=0):
        assert (
            main(
                [arg.replace("@", str(tmp_path)) for arg in line.split()]
                + list(extra_args)
            )
            == status
        )
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_sketch_users_adds_dates_incrementally(run):
    run("ingest --source @/landing --silver @/silver --progress @/progress")
    for day in ("2020-04-01", "2020-04-02"):
        run(f"sketch-users --silver @/silver --sketches @/sketches --days {day}")
    assert "|week|2020-03-30|acme|3|1|" in run("estimate-users --sketches @/sketches")


def test_exploration_workflow_on_csv_export(run, tmp_path):
    assert "|april.csv|3|1|" in run("validate --source @/landing --output @/checked")
    assert "|april.csv|4|category_id|bigint|4|" in run("infer-types --source @/landing")
    assert "|rows|cleaned|4.0|" in run(
        "explore --source @/landing/april.csv --prefix @/april"
    )
    assert "|1|view|3|" in run(
        "report --query funnel_counts --tables @/april-cleaned-4.parquet"
    )
    assert "|all|all|4|3|0|1|1|10.0|10.0|" in run(
        "analyse --snapshot @/april-cleaned-4.parquet"
    )
    run("profile-customers --tables @/april-cleaned-4.parquet --output @/customers")
    assert (tmp_path / "customers" / "_SUCCESS").exists()


def test_stream_deduplicates_across_two_source_directories(spark, run, tmp_path):
    write_parquet(tmp_path / "web" / "1.parquet", EVENTS[:2])
    write_parquet(tmp_path / "app" / "1.parquet", EVENTS[1:])
    write_parquet(tmp_path / "app" / "2.parquet", EVENTS[:1])
    run(
        "stream --table cleaned-events --inbox @/web @/app --output @/cleaned --progress @/state --files-per-batch 1"
    )
    assert spark.read.parquet(f"{tmp_path}/cleaned").count() == len(EVENTS)
    assert (tmp_path / "state" / "commits" / "1").exists()


def test_report_on_first_n_records_with_date_override(run):
    run("convert --source @/landing --tables @ --first 3")
    assert "|3|0|0|3|1|" in run("report --query row_audit --tables @ --day 2020-04-02")


def test_report_saves_result_as_parquet(spark, run, tmp_path):
    run("convert --source @/landing --tables @")
    run("report --query funnel_counts --tables @ --save-to @/funnel")
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/funnel")) == [
        (1, "view", 3),
        (2, "cart", 0),
        (3, "purchase", 1),
    ]


def test_report_cannot_overwrite_serving_table(run):
    with pytest.raises(SystemExit):
        run("report --query silver_to_gold --tables @")


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("load-silver --source @/absent.csv --silver @/silver", "does not exist"),
        (
            "load-silver --source @/landing --silver @/silver --strict",
            "malformed event times",
        ),
        (
            "publish-gold --silver @/absent --gold @/gold --day 2020-04-01 --no-database",
            "no table",
        ),
        (
            "publish-gold --silver @/silver --gold @/gold --day 2020-04-01",
            "SERVING_JDBC_URL",
        ),
        ("daily-run --source @/landing --data-dir @", "SERVING_JDBC_URL"),
        (
            "report --query row_audit --tables @/april-cleaned-4.parquet",
            "snapshot cannot",
        ),
        ("report --query funnel_counts --tables @/absent", "PATH_NOT_FOUND"),
        ("report --query funnel_counts --tables @ --day 2020-04-01", "takes no date"),
        (
            "daily-run --source @/absent --data-dir @ --input-timeout 0 --no-database",
            "No input came",
        ),
        ("check-database", "SERVING_JDBC_URL"),
    ],
)
def test_failed_command_logs_single_line_error_and_exits_nonzero(
    spark, run, tmp_path, caplog, line, message
):
    run(line, status=1)
    assert message in caplog.messages[-1] and "\n" not in caplog.messages[-1]
    assert not silver_table(spark, f"{tmp_path}/silver").dates()
