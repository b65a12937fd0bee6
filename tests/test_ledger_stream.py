"""Tests for which ledger partitions a streaming upsert rewrites, using synthetic run reports."""

from datetime import datetime

from offblock.schema import RUN_REPORT_TYPES
from offblock.streaming.models import stream_upsert_results
from tests.tables import modification_times, to_sorted_rows, write_rows


def report(report_id: int, bucket: int) -> dict:
    defaults = {
        "model": "lr",
        "pct": 25,
        "executors": 2,
        "finished_at": datetime(2023, 1, 1),
    }
    return defaults | {"report_id": report_id, "bucket": f"bucket-{bucket}"}


def test_small_batch_rewrites_one_partition_and_keeps_original_partitioning(
    spark, tmp_path, root
):
    source_dir = tmp_path / "data" / "run_reports.parquet"
    write_rows(
        source_dir / "first.parquet",
        [report(i, i) for i in range(24)],
        RUN_REPORT_TYPES,
    )
    stream_upsert_results(spark, str(source_dir.parent), root)
    mtimes_before = modification_times(f"{root}/ledger")

    write_rows(source_dir / "second.parquet", [report(99, 7)], RUN_REPORT_TYPES)
    ledger_df = stream_upsert_results(spark, str(source_dir.parent), root, partitions=3)
    changed_files = modification_times(f"{root}/ledger").items() - mtimes_before.items()
    assert (
        len({path.parent for path in mtimes_before if path.suffix == ".parquet"}) > 16
    )
    assert (
        len({path.parent for path, _ in changed_files if path.suffix == ".parquet"})
        == 1
    )
    assert ledger_df.count() == 24
    assert to_sorted_rows(
        ledger_df.filter("n_reports > 1").select("bucket", "report_id")
    ) == [("bucket-7", 99)]
