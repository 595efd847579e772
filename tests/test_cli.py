"""Test that CLI commands dispatch to their jobs."""

import inspect

import pytest

from tests.unruly_data import csv_text
from tillhouse import cli
from tillhouse.schemas.flat import STAGE_TYPED
from tillhouse.sources.database import Database


@pytest.fixture
def tillhouse(spark, capsys):
    """Return a function that runs a CLI command and parses its printed table into rows."""

    def run_command(*args):
        cli.run(spark, cli.parse_args([str(arg) for arg in args]))
        table_lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")]
            for line in table_lines[1:]
        ]

    return run_command


def test_end_to_end_from_csv_to_reports_and_database(spark, tillhouse, tmp_path):
    input_dir, staging_dir, star_dir, reports_dir = (
        tmp_path / name for name in ("in", "stage", "star", "reports")
    )
    input_dir.mkdir()
    sale = dict.fromkeys(STAGE_TYPED.columns, 3) | {"sale_date": "1/5/2024"}
    (input_dir / "monday.csv").write_text(csv_text([sale]))

    tillhouse("intake", input_dir, tmp_path / "text")
    assert tillhouse(
        "sql", tmp_path / "text", "SELECT status, loaded_rows FROM intake_report"
    ) == [["ok", "1"]]
    tillhouse("load-typed", input_dir, staging_dir)
    assert tillhouse("show", staging_dir) == [
        ["rejected_files", "0"],
        ["stage_typed", "1"],
    ]
    tillhouse("load-star", staging_dir, star_dir, "--run-id", "monday")
    tillhouse("merge", staging_dir, star_dir, "--delivery-id", "tuesday")
    tillhouse("compact", star_dir)
    join_query = (
        "SELECT store_name, count(*) FROM fact_sales NATURAL JOIN dim_store GROUP BY 1"
    )
    assert tillhouse("sql", star_dir, join_query) == [["3", "2"]]
    tillhouse("publish", star_dir, reports_dir, "--shapes", "document", "key_value")
    january_rows = [["2024", "1", "6.0", "2", "3.0"]]
    assert tillhouse("show-report", reports_dir, "document", "time") == january_rows
    assert tillhouse("list-range", reports_dir, "stores", 0, 9) == [
        ["0", "report_stores_sales:1"]
    ]
    assert tillhouse("list-range", reports_dir, "stores", 1, 9) == []
    assert ["total_revenue", "6.00"] in tillhouse(
        "get-hash", reports_dir, "report_stores_sales:1"
    )

    url = Database.embedded(spark).url
    tillhouse("export", star_dir, url)
    assert tillhouse("query", "mart_time", url) == january_rows

    tillhouse("stream", "ingest-files", input_dir, tmp_path / "live")
    assert tillhouse("show", tmp_path / "live", "sales") == [
        ["monday.csv", "2024-01-05", "3", "3", "3", "3", "3.00"]
    ]


@pytest.mark.parametrize(
    "line",
    [
        "refresh-reports in out",
        "refresh-snowflake in out --run-id 1",
        "load-text in out",
        "cast in out",
        "load-database in out somewhere",
        "keep-marts out",
        "load-snowflake in out",
        "send in some.connector --option table={table}",
        "flatten in out",
        "send-columns in somewhere",
        "send-hashes in somewhere",
        "import in out --model snowflake",
        "unused out",
    ],
)
def test_command_arguments_match_job_signature(line):
    options = cli.parse_args(line.split())
    job = options.pop("job")
    assert {"spark", *options} - {"master", "conf"} == set(
        inspect.signature(job).parameters
    )


@pytest.mark.parametrize(
    "line", ["", "query nothing in", "merge in out", "--conf x unused out"]
)
def test_invalid_arguments_exit_with_usage_message(line, capsys):
    with pytest.raises(SystemExit):
        cli.parse_args(line.split())
    assert "usage: tillhouse" in capsys.readouterr().err


def test_help_includes_query_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.parse_args(["query", "--help"])
    assert "The ten customers who spent the most." in capsys.readouterr().out


@pytest.mark.parametrize(
    ("dialect", "column", "key"),
    [
        (
            "relational",
            '"total_revenue" double precision',
            'PRIMARY KEY ("year", "month")',
        ),
        ("columnar", '"total_revenue" Nullable(Float64)', 'ORDER BY ("year", "month")'),
        ("wide_column", '"store_name" text', 'PRIMARY KEY ("year", "month")'),
    ],
)
def test_generates_mart_ddl_without_spark_session(capsys, dialect, column, key):
    cli.main(["declare", "marts", dialect])
    ddl = capsys.readouterr().out
    assert ddl.count("CREATE TABLE") == 6
    assert column in ddl
    assert key in ddl
