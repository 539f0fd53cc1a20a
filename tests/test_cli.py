"""Test the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from clickloom import cli
from clickloom.plans.clicks_sql import REQUEST_ID_RECONCILIATION


@pytest.fixture
def main(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return cli.main


def parse(command_line: str):
    return cli.build_parser().parse_args(command_line.split())


@pytest.mark.parametrize(
    "line",
    ["", "feature-profile", "ingest-logs --log-dir a --kind view --output-dir b"],
)
def test_invalid_arguments_exit_with_usage_message(line, capsys):
    with pytest.raises(SystemExit, match="2"):
        parse(line)
    assert "usage: clickloom" in capsys.readouterr().err


def test_every_job_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    usage = cli.build_parser().format_help()
    assert [
        name for name in cli.jobs() if f"`{name}`" not in readme or name not in usage
    ] == []
