"""Test that the CLI exposes every job and service."""

import pytest

from apronlog import cli
from apronlog.model import LOG
from apronlog.queries.dataset import location
from apronlog.sources.logs import read_log
from tests.support.rows import deliver, read_table_rows


@pytest.fixture
def run(spark, capsys):
    def run_command(command, *flags, **options):
        arguments = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.run(spark, cli.build_parser().parse_args([command, *arguments, *flags]))
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert f"usage: apronlog {command}" in capsys.readouterr().out


def test_end_to_end_from_feed_to_lookup(run, small_data, tmp_path):
    logs = {"flight_log": tmp_path / "flights", "order_log": tmp_path / "orders"}
    feed = location(small_data, "flight_feed")
    run(
        "publish-flights",
        feed=feed,
        flight_log=logs["flight_log"],
        rejects=tmp_path / "rejects",
    )
    reschedule_args = [
        "--assignments",
        "stt=TIMESTAMP '2025-06-01 12:00:00Z'",
        "saa=IF(lsk = 'L', 'arr', 'dep')",
    ]
    run(
        "issue-orders",
        *reschedule_args,
        **logs,
        flight_table=tmp_path / "table",
        rate=1,
    )
    run(
        "stream-all",
        "--catch-up",
        **logs,
        output=tmp_path / "out",
        checkpoint=tmp_path / "checkpoint",
    )
    stdout = run(
        "lookup",
        pair_table=tmp_path / "out/pairs",
        schemas=location(small_data, "wire_schemas"),
        aircraft=0,
    )
    assert "STT_L: 2025-06-01T12:00:00Z" in stdout
    assert "STT_S: 2025-06-01T12:00:00Z" in stdout


def test_job_prints_row_count(run, spark, small_data, tmp_path):
    order_log = deliver(
        tmp_path / "orders", read_table_rows(small_data, "order_log"), LOG
    )
    stdout = run("validate", order_log=order_log, valid_log=tmp_path / "valid")
    assert (
        stdout
        == f"validate: {read_log(spark, str(tmp_path / 'valid'), LOG).count()} rows\n"
    )


def test_query_saves_result_and_rejects_unknown_name(run, spark, small_data, tmp_path):
    run("query", name="pair_health", data_dir=small_data, save=tmp_path / "health")
    assert spark.read.parquet(str(tmp_path / "health")).columns == [
        "kkn",
        "verdict",
        "ground_micros",
    ]
    with pytest.raises(ValueError, match="pair_health"):
        run("query", name="health", data_dir=small_data)
