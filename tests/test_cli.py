"""CLI tests that run commands in sequence against a single warehouse."""

import pytest

from rankshelf.cli import main
from tests.building import (
    NEXT_RUN,
    body,
    card,
    make_impression,
    make_response,
    write_parquet_file,
    write_tables,
)
from tests.comparing import collect_rows


def run(command: str) -> None:
    assert main(command.split()) == 0


def test_list_describes_queries_and_unknown_query_is_rejected(capsys):
    run("list")
    assert (
        "hourly_impressions            Impressions of tracked brands per hour."
        in capsys.readouterr().out
    )
    with pytest.raises(SystemExit):
        run("query no_such_query --data anywhere")


def test_audit_logs_upserts_record_when_log_file_grows(warehouse, tmp_path):
    # Synthetic log lines.
    lines = [
        f"2025-11-01 00:00:01,000 INFO [Job]: {message}"
        for message in ("run started", "run finished in 2.5 s")
    ]
    for line_count, outcome in ((1, "unfinished"), (2, "ok")):
        rows = [
            (7, "2025-11-01_00-00.txt", line_number, line)
            for line_number, line in enumerate(lines[:line_count], 1)
        ]
        run(
            f"audit-logs --data {write_tables(tmp_path / outcome, run_logs=rows)} --warehouse {warehouse.root}"
        )
        assert collect_rows(
            warehouse["run_log_audit"].read().select("worker_id", "outcome")
        ) == [(7, outcome)]


def test_watch_collect_and_stream(warehouse, tmp_path):
    warehouse_root = warehouse.root
    gazetteer_csv = "city,latitude,longitude\nКазань,55.8,49.1\n"
    files = {
        "cities": "Казань\n\n",
        "phrases": "hat\n",
        "brands": "Ours\n",
        "gazetteer": gazetteer_csv,
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    run(
        f"watch --warehouse {warehouse_root} "
        + " ".join(f"--{name} {tmp_path / name}" for name in files)
    )

    # Invalid URLs simulate a service outage.
    collect_command = f"collect --warehouse {warehouse_root} --geo-url down:geo --search-url down:search --stamp 2025-11-01T00:00:01"
    assert main(collect_command.split()) == 1
    assert collect_rows(
        warehouse["run_status"].read().selectExpr("outcome", "duration_s > 0")
    ) == [("outage", True)]
    assert collect_rows(warehouse["city_params"].read().select("city", "outcome")) == [
        ("Казань", "no_answer")
    ]
    assert collect_rows(
        warehouse["run_audit"].read().select("created_at", "outcome")
    ) == [(NEXT_RUN, "empty")]

    write_parquet_file(
        tmp_path / "inbox" / "1.parquet",
        "search_responses",
        [make_response(1, body(card("A", "Ours", 100000)))],
    )
    run(f"stream ingest --source {tmp_path}/inbox --warehouse {warehouse_root}")
    assert collect_rows(warehouse.history().read()) == [make_impression(1)]
