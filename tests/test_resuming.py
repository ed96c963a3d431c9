"""Test that resumed batch jobs and streams produce the same rows as an uninterrupted run."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from churnloom.config import FIRST_WINDOW, ObservationWindow
from churnloom.features import claims
from churnloom.plans import incremental
from churnloom.plans import plain_sql as batch_sql
from churnloom.plans.feature_store import FeatureStore
from churnloom.sources.stored_table import VersionedTable
from churnloom.sources.warehouse import Warehouse, read_table
from churnloom.streaming import plain_sql as stream_sql
from churnloom.streaming import sinks
from churnloom.streaming.arrivals import LandingZone
from churnloom.streaming.live_tables import LIVE_TABLES
from tests.builders import WarehouseBuilder
from tests.comparison import assert_matches_sql, assert_same_rows


class SimulatedInterruption(Exception):
    pass


@pytest.fixture
def interrupt(monkeypatch):
    """Return a helper that makes the second merge into any table fail once, before or after it commits."""

    def inject_failure(after_storing, method="merge"):
        original_method = getattr(VersionedTable, method)
        calls = []

        def failing_write(table, *args, **kwargs):
            calls.append(table)
            if len(calls) != 2 or after_storing:
                original_method(table, *args, **kwargs)
            if len(calls) == 2:
                raise SimulatedInterruption

        monkeypatch.setattr(VersionedTable, method, failing_write)
        return calls

    return inject_failure


def test_claim_totals_resume_and_include_later_loads_from_same_year(
    spark, rough, folder, interrupt
):
    warehouse = Warehouse.from_parquet(spark, rough)
    claim_lines_df = warehouse.table("claim_line_fact").filter(
        "load_date < '2019-06-15'"
    )
    merge_calls = interrupt(after_storing=True)
    with pytest.raises(SimulatedInterruption):
        incremental.update_claim_totals(
            warehouse.with_table("claim_line_fact", claim_lines_df), folder
        )
    incremental.update_claim_totals(warehouse, folder)

    merge_count = len(merge_calls)
    totals_df = incremental.update_claim_totals(warehouse, folder)
    assert len(merge_calls) == merge_count
    assert_matches_sql(totals_df, batch_sql.CLAIM_TOTALS_INCREMENTAL, rough)


def test_batches_sharing_load_dates_accumulate_and_replays_are_idempotent(
    spark, rough, folder
):
    warehouse = Warehouse.from_parquet(spark, rough)
    year_df = warehouse.table("claim_line_fact").filter("year(load_date) = 2021")
    first_half_df, second_half_df = (
        year_df.filter(f"pmod(hash(billed_amt), 2) = {bucket}") for bucket in (0, 1)
    )

    def ingest_batch(claim_lines_df):
        return incremental.update_claim_totals(
            warehouse.with_table("claim_line_fact", claim_lines_df), folder
        ).collect()

    def recompute_totals(claim_lines_df):
        return claims.compute_monthly_totals(
            warehouse.with_table("claim_line_fact", claim_lines_df)
        ).collect()

    ingest_batch(first_half_df)
    expected = recompute_totals(year_df)
    for batch_df in (second_half_df, first_half_df, year_df):
        assert_same_rows(ingest_batch(batch_df), expected)
    assert_same_rows(
        ingest_batch(year_df.union(first_half_df)),
        recompute_totals(year_df.union(first_half_df)),
    )


def test_training_upsert_resumes_with_out_of_order_windows(
    spark, rough, folder, interrupt
):
    features_df = read_table(spark, rough, "stored_features")
    interrupt(after_storing=False)
    with pytest.raises(SimulatedInterruption):
        incremental.upsert_training_rows(
            features_df.filter("year(window_stop) > 2016"), folder
        )
    assert {
        row.window_stop.year for row in VersionedTable(folder).read().collect()
    } == {2017}
    result_df = incremental.upsert_training_rows(features_df, folder)
    assert_matches_sql(result_df, batch_sql.TRAINING_ROWS_UPSERT, rough)


def test_backfill_skips_stored_windows_and_rebuild_overwrites_only_requested_windows(
    spark, folder
):
    builder, (first_window, second_window) = WarehouseBuilder(), FIRST_WINDOW.yearly(2)
    store = FeatureStore(builder.open(spark), folder)

    def enrol_member(member_id):
        builder.month(builder.member(member_id), second_window.snapshot_month)

    def collect_members(df):
        return sorted((row.window_stop.year, row.member_id) for row in df.collect())

    enrol_member("a")
    store.backfill([first_window])
    enrol_member("b")
    assert collect_members(store.backfill([first_window, second_window])) == [
        (2020, "a"),
        (2021, "a"),
        (2021, "b"),
    ]
    enrol_member("c")
    store.rebuild([first_window])
    assert collect_members(store.read([first_window])) == [
        (2020, "a"),
        (2020, "b"),
        (2020, "c"),
    ]
    assert collect_members(store.read([second_window])) == [(2021, "a"), (2021, "b")]
    assert not store.has(ObservationWindow(date(2020, 3, 1), first_window.stop))


@pytest.mark.parametrize(
    ("name", "after_storing"),
    [
        ("claim_totals", True),
        ("churn_labels", False),
        ("zip_modal_county", True),
        ("latest_scores", True),
    ],
)
def test_stream_resumes_after_failure(
    spark, rough, folder, interrupt, monkeypatch, name, after_storing
):
    monkeypatch.setattr(sinks, "BATCHES_PER_REWRITE", 2)
    table = LIVE_TABLES[name]
    warehouse = Warehouse.from_parquet(spark, rough)
    landing_zone = LandingZone.replay(spark, rough, table.source)
    interrupt(after_storing)
    with pytest.raises(StreamingQueryException):
        table.start(warehouse, landing_zone, folder).awaitTermination()
    assert table.read(folder).count() > 0

    table.start(warehouse, landing_zone, folder).awaitTermination()
    assert_matches_sql(
        table.read(folder), getattr(stream_sql, f"STREAM_{name.upper()}"), rough
    )


@pytest.mark.parametrize("after_storing", [True, False])
def test_append_sink_writes_each_batch_exactly_once(
    spark, rough, folder, tmp_path, interrupt, after_storing
):
    members = pq.read_table(f"{rough}/member_dim.parquet")
    (tmp_path / "member_dim.parquet").mkdir()
    for offset in range(0, members.num_rows, 150):
        pq.write_table(
            members.slice(offset, 150),
            tmp_path / "member_dim.parquet" / f"{offset}.parquet",
        )
    landing_zone = LandingZone.replay(spark, str(tmp_path), "member_dim")
    assert landing_zone.path == str(tmp_path / "member_dim.parquet")

    sink = sinks.AppendSink(folder)
    stream_df = landing_zone.stream(spark, "member_dim")
    interrupt(after_storing, "append")
    with pytest.raises(StreamingQueryException):
        sink.start(stream_df, lambda batch_df: batch_df).awaitTermination()
    sink.start(stream_df, lambda batch_df: batch_df).awaitTermination()
    assert_matches_sql(sink.read(), "FROM member_dim", rough)
