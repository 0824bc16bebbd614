from __future__ import annotations

import inspect
import json

import pytest

from pagetide import cli, schemas
from pagetide.plans.catalog import PLANS
from tests.builders import clean_payload, make_event, append_parquet_file, make_message


def test_stream_batch_and_ask_commands_end_to_end(spark, tmp_path, capsys):
    topic = append_parquet_file(
        tmp_path / "topic",
        [make_message(1, clean_payload(make_event(1)))],
        schemas.MESSAGE,
    )
    warehouse = tmp_path / "warehouse"
    as_of = "--as-of 2024-01-03T14:30+02:00"
    cli.main(
        f"stream log-events --source {topic} --target {warehouse} --checkpoint {tmp_path}/state".split()
    )
    cli.main(
        f"batch refresh-hourly-rollups --source {warehouse}/event_log --target {warehouse} {as_of}".split()
    )
    cli.main(f"ask domain-stats --warehouse {warehouse} {as_of}".split())
    hourly_rows = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [row["statistics"] for row in hourly_rows] == [
        [{"domain": "en", "page_count": 1}],
        [],
        [],
        [],
        [],
        [],
    ]
    cli.main(f"ask latest-events --warehouse {warehouse} --rows 1".split())
    cli.main(f"ask preview --warehouse {warehouse} --table users".split())
    assert [
        json.loads(line)["page_title"] for line in capsys.readouterr().out.splitlines()
    ] == ["Page 1"]


def test_plan_command_writes_parquet(spark, awkward_export, tmp_path):
    cli.main(
        [
            "plan",
            "latest-events",
            "--data-dir",
            awkward_export,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10


@pytest.mark.parametrize(
    ("group", "functions"),
    [
        ("stream", cli.STREAMS),
        ("batch", cli.BATCH_JOBS),
        ("ask", cli.QUESTIONS),
        ("plan", PLANS.values()),
    ],
)
def test_every_required_argument_has_an_option(capsys, group, functions):
    for function in functions:
        with pytest.raises(SystemExit):
            cli.main([group, function.__name__.replace("_", "-"), "--help"])
        usage = capsys.readouterr().out
        _, *parameters = inspect.signature(function).parameters.values()
        required = [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]
        assert all("--" + name.replace("_", "-") in usage for name in required)
