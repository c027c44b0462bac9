"""Tests that streaming results do not depend on batch boundaries, arrival order or restarts."""

import random
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardloom.sinks.tables import BatchAppendTable, StoredTable
from cardloom.sources.tables import TABLE_SCHEMAS
from cardloom.streaming import cards, requests
from cardloom.streaming.runner import run_available_now
from tests import awkward, expected
from tests.helpers import create_arrow_table, assert_rows_equal


class StreamSourceDir:
    """A streaming source directory for a table, read as one Parquet file per micro-batch."""

    def __init__(self, spark, path, table):
        self.folder = path
        self.schema = TABLE_SCHEMAS[table]
        self.files = 0
        path.mkdir()
        reader = spark.readStream.schema(self.schema).option("maxFilesPerTrigger", 1)
        self.stream = reader.parquet(str(path))

    def deliver(self, rows):
        self.files += 1
        pq.write_table(
            create_arrow_table(self.schema, rows), self.folder / f"{self.files}.parquet"
        )


def fail_once_after_commit(monkeypatch, commit_number):
    """Raise once, right after the nth commit following this call, so that its batch is replayed."""
    commit_counter = iter(range(1, 10**6))

    def with_failure(commit):
        def wrapper(*args):
            commit(*args)
            if next(commit_counter) == commit_number:
                raise InterruptedError

        return wrapper

    commit_methods = (
        (StoredTable, "overwrite"),
        (StoredTable, "repoint"),
        (BatchAppendTable, "append"),
    )
    for table_cls, method_name in commit_methods:
        monkeypatch.setattr(
            table_cls, method_name, with_failure(getattr(table_cls, method_name))
        )


# Maps each job to (input table name, output table getter, commits per batch).
JOBS = {
    cards.refresh_on_arrival: ("card_archives", cards.refreshed_cards, 2),
    cards.keep_latest: ("raw_cards", cards.current_card_table, 1),
    cards.track_quality: ("raw_cards", cards.quality_table, 1),
    requests.answer_lookups: ("api_requests", requests.answer_table, 1),
    requests.count_traffic: ("api_requests", requests.traffic_table, 3),
    requests.group_bursts: ("api_requests", requests.burst_table, 3),
    requests.follow_searches: ("api_requests", requests.outcome_table, 2),
}


def expected_cleansed_rows(files):
    return [
        expected.build_warehouse_row(file | card, file["snapshot_date"])
        for file in expected.filter_csv_files(files)
        for card in expected.parse_csv_cards(file["content"])
    ]


def test_refresh_applies_newer_snapshot_and_ignores_older(spark, tmp_path):
    source = StreamSourceDir(spark, tmp_path / "in", "card_archives")
    root = str(tmp_path)

    def ingest_and_get_ids(day, content):
        source.deliver(
            [{"archive_id": source.files, "snapshot_date": day, "content": content}]
        )
        run_available_now(cards.refresh_on_arrival(source.stream, root))
        return sorted(
            row.id for row in cards.refreshed_cards(spark, root).read().collect()
        )

    def make_archive(card_id):
        return awkward.build_archive((cards.CARD_MEMBER, f"id\n{card_id}\n".encode()))

    older_day, newer_day = awkward.DAYS[:2]
    assert ingest_and_get_ids(older_day, make_archive("a")) == ["a"]
    assert ingest_and_get_ids(newer_day, make_archive("b")) == ["b"]
    assert ingest_and_get_ids(older_day, make_archive("c")) == ["b"]
    assert ingest_and_get_ids(newer_day, make_archive("b")) == ["b"]
    assert ingest_and_get_ids(newer_day, b"cut off") == ["b"]
    rejected_df = (
        cards.get_download_log_table(spark, root).read().filter("problem IS NOT NULL")
    )
    assert_rows_equal(rejected_df.select("archive_id", "problem"), [(4, "unreadable")])


def test_small_batches_are_appended_until_compaction_threshold(spark, tmp_path):
    source = StreamSourceDir(spark, tmp_path / "in", "raw_cards")
    root = str(tmp_path)
    table, (older_day, newer_day) = (
        cards.current_card_table(spark, root),
        awkward.DAYS[:2],
    )

    def ingest_and_count_names(ids, day, name):
        record = {"row_id": source.files, "snapshot_date": day, "name": name}
        source.deliver([record | {"id": str(card_id)} for card_id in ids])
        run_available_now(cards.keep_latest(source.stream, root))
        return Counter(
            row.name for row in cards.read_current_cards(spark, root).collect()
        )

    assert ingest_and_count_names(range(20), newer_day, "first") == {"first": 20}
    initial_files = set(table.read().inputFiles())
    assert ingest_and_count_names([0, 20], newer_day, "second") == {
        "first": 19,
        "second": 2,
    }
    assert ingest_and_count_names([1], older_day, "late") == {"first": 19, "second": 2}
    assert initial_files < set(table.read().inputFiles())
    assert ingest_and_count_names([0, 2, 3], newer_day, "third") == {
        "first": 17,
        "second": 1,
        "third": 3,
    }
    assert table.read().count() == 21


@pytest.mark.parametrize("job", [requests.count_traffic, requests.group_bursts])
def test_small_batch_rewrites_only_affected_hourly_partition(spark, tmp_path, job):
    def make_request(request_id, hour):
        timestamp = datetime(2024, 1, 5, hour, 30, request_id)
        return request_id, timestamp, timestamp, 1, "autocomplete", "a"

    def get_partition_dirs():
        return {file.rpartition("/")[0] for file in table.read().inputFiles()}

    source = StreamSourceDir(spark, tmp_path / "in", "api_requests")
    table = JOBS[job][1](spark, str(tmp_path))
    source.deliver([make_request(hour, hour) for hour in range(4)])
    run_available_now(job(source.stream, str(tmp_path)))
    initial_dirs = get_partition_dirs()
    source.deliver([make_request(9, 2)])
    run_available_now(job(source.stream, str(tmp_path)))
    assert (len(initial_dirs), len(initial_dirs - get_partition_dirs())) == (4, 1)


def test_failure_between_partition_commits_does_not_double_count_keystrokes(
    spark, tmp_path, monkeypatch
):
    def make_request(request_id, *time_parts):
        timestamp = datetime(2024, 1, 5, *time_parts)
        return request_id, timestamp, timestamp, 1, "autocomplete", "a"

    def alter_then_fail(table, clause, *args):
        original_alter(table, clause, *args)
        if clause.startswith("PARTITION"):
            raise InterruptedError

    source = StreamSourceDir(spark, tmp_path / "in", "api_requests")
    root = str(tmp_path)
    original_alter = StoredTable._alter
    source.deliver([make_request(1, 0, 59, 57), make_request(2, 1, 0, 2)])
    run_available_now(requests.group_bursts(source.stream, root))
    source.deliver([make_request(3, 1, 0, 0)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "_alter", alter_then_fail)
        run_available_now(requests.group_bursts(source.stream, root))
    run_available_now(requests.group_bursts(source.stream, root))
    assert_rows_equal(
        requests.burst_table(spark, root).read().select("keystrokes"), [(3,)]
    )
