"""Test the command-line interface and its configuration file."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.support import at, payload, write_tables
from tillwatch.cli import main
from tillwatch.config import Config, ConfigError
from tillwatch.events import ORDER
from tillwatch.operators.summaries import SUMMARIES
from tillwatch.plans import all_jobs, equivalent_sql

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


def test_local_time_checkout_matches_order_with_utc_offset(spark, tmp_path, out):
    checkout = payload(at("13:00"), user_id=1, event_type="checkout")
    order = payload(user_id=1, order_id="a", timestamp="2024-01-01T12:05:00+00:00")
    tables = {"activity_messages": checkout, "order_messages": order}
    write_tables(
        tmp_path, **{name: [(0, 0, at("12:06"), body)] for name, body in tables.items()}
    )
    topics_section = f'[topics]\nrecordings = "{tmp_path}"\nstart = "earliest"'
    config = Config(
        f'{topics_section}\n[reports]\nfolder = "{out}"\n[activity]\nzone = "Europe/Oslo"'
    )

    matches = config.live_report(spark, "checkout_matches").catch_up(spark)

    assert matches.select("checkout_time", "order_id").collect() == [(at("12:00"), "a")]


def test_job_command_saves_its_result(spark, awkward_dir, out):
    main(["job", "session_funnel", awkward_dir, "--save", out])

    assert spark.read.parquet(out).count() == 5


def test_obsolete_command_lists_paths_superseded_by_rerun(
    spark, awkward_dir, out, capsys
):
    for _ in range(2):
        all_jobs()["current_order_summary"](spark, awkward_dir, out)

    main(["obsolete", out])

    assert capsys.readouterr().out.split() == [f"{out}/_retired"]


def test_job_command_converts_parameters_to_expected_types(spark, awkward_dir, out):
    command = ["job", "hourly_order_forecast", awkward_dir, "--out-dir", out]

    main([*command, "--set", "first_day=2024-03-11"])

    forecast = spark.read.parquet(f"{out}/order_forecast")
    assert forecast.agg({"hour_start": "min"}).first()[0] == datetime(2024, 3, 11)


@pytest.mark.parametrize("assignment", ["first_day=soon", "last_day=2024-03-11"])
def test_job_command_rejects_invalid_parameter(awkward_dir, capsys, assignment):
    with pytest.raises(SystemExit):
        main(["job", "hourly_order_forecast", awkward_dir, "--set", assignment])

    assert "first_day" in capsys.readouterr().err


def test_list_describes_every_job(capsys):
    main(["list"])

    assert len(capsys.readouterr().out.splitlines()) == len(all_jobs())


def test_describe_explains_a_job_and_its_parameters(capsys):
    main(["describe", "late_orders"])

    stdout = capsys.readouterr().out
    assert "watermark" in stdout and "period = 30 (minutes)" in stdout


def test_service_example_reads_credentials_from_environment(monkeypatch):
    # These are dummy test credentials.
    monkeypatch.setenv("SHOP_DB_USER", "writer")
    monkeypatch.setenv("SHOP_DB_PASSWORD", 'not "${real}"')

    service = Config.load(str(EXAMPLES_DIR / "kafka_to_postgres.toml")).live_summaries()

    assert tuple(service.sources) == SUMMARIES
    assert [topic.name for topic in service.sources.values()] == [
        "orders",
        "userActivity",
    ]
    assert (service.target.user, service.target.password) == ("writer", 'not "${real}"')
    assert (service.connections, service.interval) == (4, timedelta(seconds=10))


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("[topic]", "unknown section"),
        ('[topics]\nbroker = "a"', "unknown keys"),
        ('[topics]\nbrokers = "a"\nfolder = "b"', "exactly one of"),
        ('[topics]\nbrokers = "${SURELY_NOT_SET}"', "SURELY_NOT_SET"),
    ],
)
def test_invalid_config_raises_descriptive_error(text, complaint):
    with pytest.raises(ConfigError, match=complaint):
        Config(text).topic(ORDER)
