"""Tests for reading CSV files and CSV text stored in a table column. All file contents are synthetic."""

from __future__ import annotations

import csv
import io
import os
from datetime import date
from decimal import Decimal
from pathlib import Path
from random import Random
from threading import Timer

import pytest

from tests.support import (
    query_rows,
    assert_same_rows,
    sort_rows,
    plan_of,
    settings,
    write_tables,
)
from tillhouse.functions.parsing import NULL_MARKERS
from tillhouse.plans import audits
from tillhouse.plans.audits import audit_csv
from tillhouse.schemas import FEED_SCHEMA, to_ddl
from tillhouse.sources import csv_files, product_files
from tillhouse.sources.csv_files import (
    FEED_HEADERS,
    PRODUCT_HEADERS,
    read_csv,
    stream_feed_csv,
    write_csv,
)
from tillhouse.storage.scratch import materialize
from tillhouse.streaming.feed import FeedLanding, land_csv_folder
from tillhouse.streaming.load import stream_load_csv
from tillhouse.warehouse.loader import load_csv
from tillhouse.warehouse.quarantine import Quarantine
from tillhouse.warehouse.store import Warehouse

FEED_HEADER = ",orderID,Customer_ID,Product_ID,quantity,date\n"
REQUIRED_COLUMNS = [
    "Product_ID",
    "Product_Category",
    "supplierID",
    "supplierName",
    "storeID",
    "storeName",
]
PRICE_COLUMNS = ["price", "Price", "price$", "Price$"]


def random_edge_case_text(rng: Random) -> str:
    tokens = [
        "a",
        "NA",
        "null",
        " ",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        "\\",
        "#",
        "'",
        "\t",
        "é",
        "\U0001f9f8",
    ]
    return "".join(rng.choices(tokens, k=rng.randint(0, 4)))


def write_text_file(path: Path, text: str) -> str:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


@pytest.fixture
def sources(tmp_path) -> list[str]:
    """Paths to raw feed, product and customer CSVs, with source-system column names and no line numbers."""
    lines = "0,o1,c1,p1,2,3/4/2018\n1,o1,c1,p1,9,3/4/2018\n2,o2,c9,p1,1,never\n3,o3,c1,p9,1,\n4,o4,c1,p1,x,\n"
    customer_header = "Customer_ID,Gender,Age,Occupation,City_Category,Stay_In_Current_City_Years,Marital_Status"
    return [
        write_text_file(tmp_path / "feed/monday.csv", FEED_HEADER + lines),
        write_text_file(
            tmp_path / "products.csv",
            f"price$,{','.join(REQUIRED_COLUMNS)}\r\n$2.675,p1,NA,1,A,2,B\r\n9,p1,Tea,1,A,2,B\r\n",
        ),
        write_text_file(
            tmp_path / "customers.csv",
            f"\ufeff{customer_header}\nc1,F,20-29,Baker,A,2,1\n",
        ),
    ]


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory) -> str:
    rng = Random(11)
    csv_texts = [
        None,
        "",
        "\r\n\n",
        ",".join([*REQUIRED_COLUMNS, "price"]),
        f"price,{','.join(REQUIRED_COLUMNS)}\n" + "1,p\n" * 20_000,
    ]
    for _ in range(150):
        columns = REQUIRED_COLUMNS[rng.random() < 0.1 :] + rng.sample(
            PRICE_COLUMNS, rng.choice([0, 1, 1, 2])
        )
        columns += rng.sample(
            ["", "storeID", " price", "note,\nlong"], rng.randint(0, 2)
        )
        records = [
            [random_edge_case_text(rng) for _ in range(rng.choice([0, 1, 5, 8, 8, 12]))]
            for _ in range(6)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        writer = csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        )
        writer.writerows(
            [[]] * rng.randint(0, 1) + [rng.sample(columns, len(columns)), *records]
        )
        csv_texts.append(
            buffer.getvalue()
            if rng.random() < 0.7
            else buffer.getvalue().rstrip("\r\n")
        )
    files = [(file_id, "products.csv", text) for file_id, text in enumerate(csv_texts)]
    return write_tables(tmp_path_factory.mktemp("deliveries"), product_files=files)


@pytest.mark.parametrize("name", ["medium", "deliveries", "empty"])
def test_product_file_parsing_matches_csv_module(spark, request, tmp_path, name):
    data_dir = request.getfixturevalue(name)
    expected_checks = []
    expected_rows = []
    expected_rejections = []
    for file_id, text in query_rows(
        data_dir, "SELECT file_id, csv_text FROM product_files"
    ):
        header, *records = [
            row for row in csv.reader(io.StringIO(text or "", newline="")) if row
        ] or [[]]
        price_column = next(
            (column for column in PRICE_COLUMNS if column in header), None
        )
        missing_columns = [
            column for column in REQUIRED_COLUMNS if column not in header
        ]
        expected_checks.append(
            (
                file_id,
                price_column,
                ",".join(missing_columns),
                bool(price_column) and not missing_columns,
                len(records),
            )
        )
        if missing_columns or not price_column:
            expected_rejections.append(
                (
                    file_id,
                    missing_columns if price_column else [*missing_columns, "price"],
                )
            )
            continue
        column_indexes = [
            header.index(column)
            for column in (*REQUIRED_COLUMNS[:2], price_column, *REQUIRED_COLUMNS[2:])
        ]
        for line_no, record in enumerate(records, 1):
            fields = (
                record[index] if index < len(record) else "" for index in column_indexes
            )
            expected_rows.append(
                (
                    file_id,
                    line_no,
                    *(
                        "Unknown" if field in NULL_MARKERS else field
                        for field in fields
                    ),
                )
            )

    assert_same_rows(
        product_files.check_product_file_headers(spark, data_dir), expected_checks
    )
    assert_same_rows(
        product_files.read_product_files(spark, data_dir, str(tmp_path)), expected_rows
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "refused_files/version-1")).drop("file_name"),
        expected_rejections,
    )


def test_landing_preserves_arbitrary_text_and_reads_only_new_files_on_resume(
    spark, tmp_path
):
    rng = Random(2)
    lines = [
        (line_no, *(random_edge_case_text(rng) for _ in range(5)))
        for line_no in range(2000)
    ]
    lines += [(2**40, None, "", None, "", "x" * 50_000), (-1, *list(FEED_SCHEMA)[1:])]
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "landing")
    for batch in (lines[:1000], lines[1000:]):
        write_csv(
            spark.createDataFrame(batch, to_ddl(FEED_SCHEMA)).repartition(3), input_dir
        )
        landed_df = land_csv_folder(spark, input_dir, output_dir, files_per_batch=2)
    assert_same_rows(
        landed_df,
        [["" if field is None else field for field in line] for line in lines],
    )
    assert len(list(tmp_path.glob("landing/landed_lines/commit_no=*"))) == 4


def test_csv_backfill_is_idempotent(spark, sources, tmp_path):
    expected = [
        ("o1", "p1", "c1", "Unknown", "Baker", date(2018, 3, 4), 2, Decimal("5.35")),
        ("o2", "p1", "c9", "Unknown", None, date(2017, 1, 1), 1, Decimal("2.68")),
    ]
    for _ in range(2):
        assert sort_rows(load_csv(spark, *sources, str(tmp_path / "star"))) == expected
    assert all(
        row.all_passed
        for row in audit_csv(spark, *sources[:2], str(tmp_path / "star")).collect()
    )


def test_streams_csv_files_into_warehouse(spark, sources, tmp_path):
    def load_and_get_kpis(feed_path: str) -> list[tuple]:
        return sort_rows(
            stream_load_csv(spark, feed_path, *sources[1:], f"{tmp_path}/star")
        )

    assert load_and_get_kpis(sources[0]) == [(2, Decimal("8.03"), 2)]
    write_text_file(
        tmp_path / "feed/tuesday.csv",
        FEED_HEADER + "0,o1,c1,p1,7,3/5/2018\n1,o5,c1,p1,4,3/5/2018\n",
    )
    assert load_and_get_kpis(str(tmp_path / "feed")) == [(3, Decimal("18.73"), 2)]


@pytest.mark.parametrize("files_per_batch", [3, 100])
def test_files_with_same_mtime_are_ordered_by_name_and_quarantined_once(
    spark, sources, tmp_path, files_per_batch
):
    feed_dir = str(tmp_path / "same age")
    warehouse_dir = str(tmp_path / "star")
    for file_no in Random(3).sample(range(1, 9), 8):
        lines = f"0,o1,c1,p1,{file_no},3/4/2018\n1,o2,c1,p1,x,\n2,o2,c1,p1,x,\n"
        os.utime(
            write_text_file(
                Path(feed_dir) / f"till {file_no}, 100%.csv", FEED_HEADER + lines
            ),
            (1000, 1000),
        )
    write_text_file(Path(feed_dir) / "closed today.csv", FEED_HEADER)
    assert sort_rows(
        stream_load_csv(spark, feed_dir, *sources[1:], warehouse_dir, files_per_batch)
    ) == [(1, Decimal("2.68"), 1)]
    assert all(
        row.all_passed
        for row in audit_csv(spark, feed_dir, sources[1], warehouse_dir).collect()
    )

    (Path(feed_dir) / "till 2, 100%.csv").unlink()
    load_csv(spark, feed_dir, *sources[1:], warehouse_dir, line_breaks=False)
    assert Quarantine.of(Warehouse(spark, warehouse_dir)).lines().count() == 16


def test_stream_on_empty_directory_waits_for_schema_from_first_file(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    first_file = Path(
        write_text_file(tmp_path / "first.csv", FEED_HEADER + "0,o1,c1,p1,1,today\n")
    )
    input_dir.mkdir()
    Timer(1.5, first_file.rename, [input_dir / first_file.name]).start()
    job = FeedLanding(spark)
    job.run(stream_feed_csv(spark, str(input_dir), wait=True))
    assert sort_rows(job.result()) == [(1, "o1", "c1", "p1", "1", "today")]


def test_line_numbers_follow_file_mtime_and_position_across_splits(spark, tmp_path):
    for file_name, start in (("b.csv", 1), ("a.csv", 5001)):
        path = write_text_file(
            tmp_path / file_name,
            FEED_HEADER
            + "".join(f"0,{n},c,p,1,\n" for n in range(start, start + 5000)),
        )
        os.utime(path, (start, start))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        lines_df = read_csv(spark, str(tmp_path), FEED_HEADERS, line_breaks=False)
    assert sort_rows(lines_df.select("line_no", "order_id")) == [
        (n, str(n)) for n in range(1, 10_001)
    ]


@pytest.mark.parametrize(
    "names, chosen",
    [("Price,price", "2"), ("price$,Price$", "1"), ("cost,Price$", "2")],
)
def test_selects_preferred_price_column(spark, tmp_path, names, chosen):
    path = write_text_file(
        tmp_path / "products.csv",
        f"{names},{','.join(REQUIRED_COLUMNS)}\n1,2,p1,Tea,1,A,2,B\n",
    )
    assert read_csv(spark, path, PRODUCT_HEADERS).first().price == chosen


def test_product_master_without_price_column_raises(spark, tmp_path):
    path = write_text_file(
        tmp_path / "products.csv", f"PRICE,{','.join(REQUIRED_COLUMNS)}\n"
    )
    with pytest.raises(ValueError, match="has no price column"):
        read_csv(spark, path, PRODUCT_HEADERS)


def test_inconsistent_column_order_across_files_raises(spark, tmp_path):
    write_text_file(tmp_path / "a.csv", FEED_HEADER + "0,o1,c1,p1,1,\n")
    write_text_file(
        tmp_path / "b.csv",
        ",Customer_ID,orderID,Product_ID,quantity,date\n0,c1,o1,p1,1,\n",
    )
    with pytest.raises(Exception, match="does not conform|FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), FEED_HEADERS).collect()


def test_line_numbering_avoids_shuffle(spark, tmp_path):
    for file_name, start in (("c.csv", 1), ("a.csv", 4), ("b.csv", 7)):
        path = write_text_file(
            tmp_path / file_name,
            FEED_HEADER + "".join(f"0,{n},c,p,1,\n" for n in range(start, start + 3)),
        )
        os.utime(path, (min(start, 4),) * 2)
    plans = []

    def materialize_spy(df):
        if "order_id" in df.columns:
            plans.append(plan_of(df))
        return materialize(df)

    lines_df = csv_files.read_feed_csv(
        spark, str(tmp_path), after=100, keep=materialize_spy
    )
    assert sort_rows(lines_df.select("line_no", "order_id")) == [
        (100 + n, str(n)) for n in range(1, 10)
    ]
    assert not any("partitioning(" in plan for plan in (*plans, plan_of(lines_df)))


def test_audit_scales_shuffle_partitions_with_row_count(
    spark, sources, tmp_path, monkeypatch
):
    feed_path = write_text_file(
        tmp_path / "sixty.csv",
        FEED_HEADER + "".join(f"0,o{n},c1,p1,1,\n" for n in range(60)),
    )
    plans, first_per_key = [], audits.first_per_key

    def first_per_key_spy(*args, **kwargs):
        plans.append(plan_of(df := first_per_key(*args, **kwargs)))
        return df

    monkeypatch.setattr("tillhouse.session.ROWS_PER_TASK", 3, raising=False)
    monkeypatch.setattr(audits, "first_per_key", first_per_key_spy)
    metrics_df = audit_csv(
        spark, feed_path, sources[1], write_tables(tmp_path / "no facts")
    )
    assert metrics_df.filter("metric = 'rows'").first().expected == 60
    assert ", 20), ENSURE_REQUIREMENTS" in plans[0]
    assert (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )
