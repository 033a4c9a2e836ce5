"""Tests for loading successive deliveries into the raw tables and mart. Corrupt files and passwords are synthetic."""

from collections import defaultdict
from datetime import date, datetime

import pytest

from reelmart.cli import main
from reelmart.mart.sources import CSV_SOURCES, PAYMENT, RawTables
from reelmart.plans.merged_tables import TABLE_BY_SOURCE, MergedTables
from reelmart.plans.warehouse import Warehouse
from reelmart.queries import common_sql, loads, loads_sql
from reelmart.sources.landing import Landing
from tests.support import (
    create_archive_df,
    assert_same_rows,
    stopped_at,
    write_raw_tables,
    write_files,
)

JULY = datetime(2023, 7, 1)
AUGUST = datetime(2023, 8, 1)


@pytest.fixture
def business(tmp_path):
    """Create one member with a rental and three payments, plus a manifest of two-part payment snapshots."""
    july_parts = {"payment/a.csv": 1, "payment/b.csv": 2, "payment/b_fixed.csv": 2}
    august_parts = {"payment/next.csv": 1, "payment/never.csv": 2}
    return write_raw_tables(
        tmp_path / "tables",
        member_extract=[
            dict(memberid=1, memberaddressid=1, membershipid=1, extracted_at=JULY)
        ],
        membership=[dict(membershipid=1, membershipmonthlyprice=20)],
        zipcode=[dict(zipcodeid=1, stateid=1)],
        states=[dict(stateid=1)],
        dvd=[dict(dvdid=1, arrived_at=JULY)],
        rental=[dict(rentalid=1, memberid=1, dvdid=1)],
        payment=[
            dict(paymentid=payment_id, memberid=1, amountpaid=20)
            for payment_id in (1, 2, 3)
        ],
        payment_manifest=[
            dict(pieceid=part_id, copied_at=snapshot_ts, file_path=path)
            for snapshot_ts, files in ((JULY, july_parts), (AUGUST, august_parts))
            for path, part_id in files.items()
        ],
    )


def test_payment_deletes_apply_only_after_corrected_file_completes_snapshot(
    spark, folder, business
):
    raw = Warehouse(folder / "dw").raw
    landing = Landing(folder / "zone")
    merged = MergedTables(raw, RawTables(spark, business.folder))

    def load_delivery(files):
        landing.receive(
            create_archive_df(
                spark,
                {f"payment/{name}.csv": f"header\n{text}" for name, text in files},
            )
        )
        raw.load(landing, [PAYMENT], AUGUST)

    def get_payment_amounts():
        return dict(merged["payment"].select("paymentid", "amountpaid").collect())

    load_delivery(
        [
            ("a", "1,1,25,,\n"),
            ("b", "cut off\n"),
            ("next", "8,1,20,,\n"),
            ("unlisted", "9,1,20,,\n"),
        ]
    )
    merged.catch_up(AUGUST.date())
    assert get_payment_amounts() == {1: 25, 2: 20, 3: 20, 8: 20, 9: 20}
    load_delivery([("b_fixed", "2,1,20,,\n"), ("stray", "7,1,20,,\n")])
    with stopped_at("merges"):
        merged.catch_up(AUGUST.date())
    assert len(get_payment_amounts()) == 5
    for _ in range(2):
        merged.catch_up(AUGUST.date())
    assert get_payment_amounts() == {1: 25, 2: 20, 8: 20}
    change_log_df = (
        raw.table("payment_history").read().select("paymentid", "changetype")
    )
    assert_same_rows(change_log_df, [(1, 2), (8, 1), (9, 1), (3, 3), (9, 3)])
    merge_counts_df = (
        merged.tallies().filter("table_name = 'payment'").drop("table_name")
    )
    assert_same_rows(merge_counts_df, [(2, 1, 0, 5, 1), (0, 0, 2, 3, 2)])


def test_later_runs_preserve_loaded_data_and_ingest_new_files(spark, folder, business):
    warehouse = Warehouse(folder / "dw")
    landing_path = (folder / "zone").path
    warehouse_args = ["--warehouse", warehouse.root.path]
    table_args = ["--tables", str(business.folder)]
    landing_args = ["--landing", landing_path, "--at", "2023-08-01T00:00"]

    def write_landing_files(record_id):
        csv_by_source = {
            "member": f"1,,Name {record_id},,,1,,,made-up,1,\n{record_id},,New,,,1,,,made-up,1,",
            "payment": f"{record_id},1,20,,",
            "dvd": f"1,Title {record_id},,,,,,,",
            "dvdreview": f"{record_id},1,5,20{30 - record_id}-01-01 00:00:00,",
        }
        write_files(
            landing_path,
            {
                f"{source}/{record_id}.csv": f"header\n{text}\n"
                for source, text in csv_by_source.items()
            },
        )

    write_landing_files(10)
    with stopped_at("top_titles_in_stock"):
        main(["deliver", *landing_args, *table_args, *warehouse_args])
    write_landing_files(11)
    main(["deliver", *landing_args, *table_args, *warehouse_args])
    main(["register", "delivered", *warehouse_args])
    write_landing_files(12)
    main(["load", *landing_args, *warehouse_args])
    with stopped_at("fact_member"):
        main(["refresh", *table_args, *warehouse_args, "--date", "2023-08-02"])
    assert (
        spark.table("delivered.dim_payment").count()
        == spark.table("delivered.fact_member").count()
        == 5
    )
    main(["refresh", *table_args, *warehouse_args, "--date", "2023-08-02"])

    new_ids = [(10,), (11,), (12,)]
    assert warehouse.run_dates() == [date(2023, 8, 1), date(2023, 8, 2)]
    assert_same_rows(
        spark.table("delivered.fact_member").select("paymentid"),
        [(1,), (2,), (3,), *new_ids],
    )
    assert_same_rows(
        warehouse.raw.table("payment_history").read().select("paymentid"), new_ids
    )
    assert_same_rows(warehouse.read("stg_dvdreview").select("memberid"), new_ids)
    assert_same_rows(
        warehouse.read("dim_dvd").select("dvdtitle", "ingestion_timestamp"),
        [("Title 10", JULY)],
    )
    expected_versions = [
        (1, None),
        *((1, f"Name {n}") for (n,) in new_ids),
        *((n, "New") for (n,) in new_ids),
    ]
    assert_same_rows(
        warehouse.read("dim_members").select("memberid", "memberlastname"),
        expected_versions,
    )


def replay_merges(dataset):
    """Replay each delivery's loaded rows in memory and yield insert, update, delete and total counts."""
    loaded_files = {
        row[:2]
        for row in dataset.fetch(loads_sql.DELIVERY_LOAD_LEDGER)
        if row[3] == "loaded"
    }
    manifest = {
        path: (snapshot_ts, part_id)
        for part_id, snapshot_ts, path in dataset.fetch("FROM payment_manifest")
    }
    for source in (source for source in CSV_SOURCES if source.name in TABLE_BY_SOURCE):
        order_by = "ORDER BY extracted_at" if source.name == "member" else ""
        rows = dataset.fetch(
            f"SELECT {', '.join(source.schema.names)} FROM {TABLE_BY_SOURCE[source.name]} {order_by}"
        )

        def get_merge_key(row):
            return object() if source.name == "dvdreview" else row[0]

        table, loaded_parts, complete_snapshots, ids_by_snapshot = (
            {get_merge_key(row): row for row in rows},
            set(),
            set(),
            defaultdict(set),
        )
        for delivery, archive in enumerate(
            ("landing_lines", "landing_lines_2", "landing_lines_3"), start=1
        ):
            before = dict(table)
            for path, _, *row in sorted(
                dataset.fetch(common_sql.loaded_lines(source.name, archive))
            ):
                if (delivery, path) in loaded_files:
                    table[get_merge_key(row)] = tuple(row)
                    if path in manifest:
                        ids_by_snapshot[manifest[path][0]].add(row[0])
            loaded_parts |= {
                manifest[path] for path in manifest if (delivery, path) in loaded_files
            }
            incomplete_snapshots = {
                ts for ts, _ in set(manifest.values()) - loaded_parts
            }
            for snapshot_ts in (
                {ts for ts, _ in loaded_parts}
                - incomplete_snapshots
                - complete_snapshots
                if source.name == "payment"
                else ()
            ):
                complete_snapshots.add(snapshot_ts)
                retained_ids = set().union(
                    *(ids for ts, ids in ids_by_snapshot.items() if ts >= snapshot_ts)
                )
                table = {id_: row for id_, row in table.items() if id_ in retained_ids}
            updated_count = sum(
                before[id_] != table[id_] for id_ in before.keys() & table.keys()
            )
            yield delivery, source.name, len(table.keys() - before), updated_count, len(
                before.keys() - table
            ), len(table)


def test_delivery_merge_counts_match_in_memory_replay(spark, dataset):
    _, rows = dataset.run(spark, loads.delivery_raw_merge)
    assert_same_rows(rows, list(replay_merges(dataset)))
