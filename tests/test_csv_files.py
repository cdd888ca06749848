"""Tests for CSV directory reads and writes. All file contents, valid or malformed, are synthetic."""

import csv
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tests.helpers import (
    PlannedStop,
    add_table_file,
    session_settings,
    stop_after_write,
)
from tillcast.ingest.csv_files import (
    encode_store_csv,
    load_record_files,
    merge_weather_files,
    publish_record_files,
)
from tillcast.operators.messages import decode_messages
from tillcast.schemas import PROFILE_FEED, REPORT_FILES
from tillcast.sources.csv_folder import read_csv_files, unpack_files
from tillcast.sources.tables import read_location, read_table
from tillcast.sources.topics import Broker, FolderTopic


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "exports").mkdir()
    return tmp_path / "exports"


def read_written_rows(path: str) -> list[dict]:
    rows = []
    for part_file in Path(path).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def test_only_first_line_is_header_when_file_spans_partitions(spark, folder):
    lines = [f"{i},x" if i % 7 else "Sales,store" for i in range(700)]
    (folder / "long.csv").write_text("﻿" + "\r\n".join(lines), encoding="utf-8")

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        rows = read_csv_files(
            spark, str(folder), None, ["sales", "store", "absent"]
        ).collect()

    assert sorted(f"{row.sales},{row.store}" for row in rows) == sorted(lines[1:])
    assert {(row.file_name, row.problem, row.absent) for row in rows} == {
        ("long.csv", None, None)
    }


def test_chunked_unpacking_matches_whole_file(spark, awkward_dir, tmp_path):
    def unpack_and_read(name, **options):
        unpack_files(
            read_table(spark, awkward_dir, REPORT_FILES),
            str(tmp_path / name),
            **options,
        )
        return read_csv_files(spark, str(tmp_path / name), None, ["store", "sales"])

    assert_same_rows(unpack_and_read("pieces", piece_lines=9), unpack_and_read("whole"))


def test_merge_logs_unknown_states_quarantines_bad_rows_and_overwrites_output(
    spark, folder, work_dir, caplog
):
    (folder / "Bremen.csv").write_text(
        'events,DATE\n"Fog, ""thick""",2020-01-01\nRain\n'
    )
    (folder / "Atlantis.csv").write_text("date\n2020-01-01\n")
    (folder / "Brandenburg.csv").write_text("date\n2020-01-01\n")
    (folder / "notes.txt").write_text("date\n2020-01-01\n")

    for _ in range(2):
        merge_weather_files(spark, "unused", folder=str(folder), work_dir=work_dir)

    (row,) = read_written_rows(f"{work_dir}/merged")
    assert (row["date"], row["events"], row["state"]) == (
        "2020-01-01",
        'Fog, "thick"',
        "HB,NI",
    )
    assert set(caplog.messages) == {"Ignoring Atlantis.csv: no state has that name"}
    assert read_location(spark, f"{work_dir}/quarantine").collect() == [
        ("Bremen.csv", "Rain", "wrong_field_count")
    ]


def test_load_is_idempotent_after_interruption(spark, folder, work_dir):
    def load():
        loaded_df = load_record_files(
            spark, "unused", folder=str(folder), work_dir=work_dir
        )
        return sorted((row.file_name, row.sales) for row in loaded_df.collect())

    (folder / "first.csv").write_text("store,sales,open\n1,10,t\n,x,t\n")
    with stop_after_write(1), pytest.raises(PlannedStop):
        load()
    (folder / "second.csv").write_text('sales,store\n20,2\n"3,3\n')

    assert load() == load() == [("first.csv", 10), ("second.csv", 20)]
    assert sorted(read_location(spark, f"{work_dir}/quarantine").collect()) == [
        ("first.csv", ",x,t", "missing store, bad_int sales"),
        ("second.csv", '"3,3', "bad_quoting"),
    ]


def test_loads_all_files_when_count_exceeds_batch_size(
    spark, folder, work_dir, monkeypatch
):
    monkeypatch.setattr("tillcast.sources.ledger._FILES_PER_STEP", 2)
    for i in range(5):
        (folder / f"{i}.csv").write_text(f"store,sales\n1,{i}\n")
    loaded_df = load_record_files(
        spark, "unused", folder=str(folder), work_dir=work_dir
    )
    assert sorted(row.sales for row in loaded_df.collect()) == list(range(5))


def test_publishes_to_custom_topic_with_message_key(spark, folder, work_dir):
    (folder / "stores.csv").write_text('Store,StoreState\n7,"HB,NI"\n')

    publish_record_files(
        spark,
        "unused",
        folder=str(folder),
        topic="Store",
        key="store",
        work_dir=work_dir,
    )

    messages_df = FolderTopic(spark, f"{work_dir}/topics/Store").read()
    registry = Broker.in_folder(work_dir).registry(spark)
    (row,) = decode_messages(messages_df, registry, "Store").collect()
    assert (row.message_key, row.schema_id, row.storestate, row.promo2) == (
        b"7",
        2,
        "HB,NI",
        None,
    )


def test_written_store_files_match_returned_lines(spark, awkward_dir, work_dir):
    columns = "store, promointerval,competitiondistance"

    lines_df = encode_store_csv(spark, awkward_dir, columns=columns, target=work_dir)

    header = "store,promointerval,competitiondistance\n"
    parts = [
        part.read_bytes().decode() for part in sorted(Path(work_dir).glob("*.csv"))
    ]
    assert all(part.startswith(header) for part in parts)
    assert "".join(part.removeprefix(header) for part in parts) == "".join(
        row.csv_line + "\n" for row in lines_df.collect()
    )


def test_no_store_files_are_written_without_messages(spark, tmp_path, work_dir):
    data_dir = add_table_file(
        tmp_path, PROFILE_FEED.capture, [{"message_id": 1, "error": "lost"}]
    )
    assert encode_store_csv(spark, data_dir, target=work_dir).count() == 0
    assert not Path(work_dir).exists()
