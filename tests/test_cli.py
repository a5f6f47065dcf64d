import pyarrow.parquet as pq
import pytest

from tests.building import (
    at,
    make_delivery,
    make_listing,
    make_mention,
    make_page,
    values,
    write_rows,
)
from tickertide import cli, schemas


@pytest.fixture
def run(spark, store, tmp_path, monkeypatch):
    input_dir = tmp_path / "inputs"
    tables = {
        "mention_hours": (
            [make_mention(hour, "AAAUSD", 150.0) for hour in (0, 1, 24)],
            schemas.MENTION_HOURS_SCHEMA,
        ),
        "mention_deliveries": (
            [make_delivery(0, make_mention(1, "AAAUSD", 450.0))],
            schemas.MENTION_DELIVERIES_SCHEMA,
        ),
        "ticker_dictionary": (
            [{"priority": 0, "token": "AAA"}],
            schemas.TICKER_DICTIONARY_SCHEMA,
        ),
        "listing_pages": (
            [make_page(0, [make_listing("AAA", "a", price=2)])],
            schemas.FEED_PAGES_SCHEMA,
        ),
    }
    for name, (rows, schema) in tables.items():
        write_rows(input_dir / f"{name}.parquet" / "0.parquet", rows, schema)
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command: cli.main(
        ["--inputs", str(input_dir), "--store", store.folder, *command.split()]
    )


def test_restate_initializes_log_and_applies_corrections(store, run, capsys):
    run("restate")
    assert capsys.readouterr().out == "2 rows corrected\n"
    assert values(store.restated_metrics.read(), "symbol_sma1") == [150, 250, 300]


def test_query_prints_result_path_and_supersedes_previous_result(run, capsys):
    run("query late_arrivals")
    first_path = capsys.readouterr().out.strip()
    assert sorted(pq.read_table(first_path)["row_count"].to_pylist()) == [1, 2]
    run("query late_arrivals")
    second_path = capsys.readouterr().out.strip()
    run("superseded")
    superseded_paths = capsys.readouterr().out.split()
    assert first_path in superseded_paths and second_path not in superseded_paths
