"""Tests for CSV ingestion and export. Malformed lines and edge-case strings are synthetic."""

import csv
import datetime as dt
import itertools
import os
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.plans.landing.csv_files import (
    audit_landed_files,
    landed_lines,
    read_term_loan_csv,
)
from loanloom.plans.landing.raw_feeds import land_csv_files, replay_dropped_files
from loanloom.plans.structured.loans import load_term_loans
from loanloom.sources import files
from loanloom.sources.csv_export import export_layers, export_table, read_export
from loanloom.sources.csv_lines import parse_lines
from loanloom.sources.literal import create_local_dataframe
from loanloom.sources.raw import read_table
from loanloom.streaming.appends import (
    REJECTED_LINES,
    stream_csv_ingest,
    stream_drop_resent_rows,
)
from tests.support import row_multiset, day, evening, write_tables

HEADER = (
    "loan_id,account_id,customer_id,origination_date,loan_product,loan_amount,interest_rate,"
    "term_months"
)
VALID_LINE = 'L-A-0001, ACC-001 ,"CUST,""1""",2024-03-15,TERM_LOAN,10.005,0.1,24'
UNCLOSED_QUOTE_LINE = 'L-A-0002,"ACC-002,CUST-002,2024-03-15,TERM_LOAN,10,0.1,24'


def reference_split_line(line: str) -> list[str | None] | None:
    """Parse a CSV line character by character, returning None if its quoting is malformed."""
    fields, inside_quotes = [""], False
    for character in line:
        inside_quotes ^= character == '"'
        if character == "," and not inside_quotes:
            fields.append("")
        else:
            fields[-1] += character
    values = []
    for field in fields:
        if '"' in field:
            inner = field[1:-1]
            if field != f'"{inner}"' or '"' in inner.replace('""', ""):
                return None
            field = inner.replace('""', '"')
        values.append(field.strip(" ") or None)
    return values


def write_csv_file(
    drop_dir: Path, name: str, *lines: str, ending: str = "\n", on: int = 1
) -> None:
    path = drop_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + ending for line in lines).encode())
    os.utime(path, (0, evening(on).replace(tzinfo=dt.UTC).timestamp()))


def test_parse_lines_matches_reference_parser(spark):
    texts = {
        "".join(line)
        for n in range(1, 8)
        for line in itertools.product('a", ', repeat=n)
    }
    texts |= {
        "".join(line)
        for line in itertools.product('",\\#\t\0\ufeff\U0001f69a', repeat=5)
    }
    texts.add('"' + 'a,""' * 50_000 + '",b')
    lines_df = create_local_dataframe(
        spark, [(text, text) for text in texts], "text string, line_text string"
    )
    for row in parse_lines(
        lines_df, StructType.fromDDL("a string, b string")
    ).collect():
        values = reference_split_line(row.text)
        if values and len(values) == 2:
            assert (row.status, [row.a, row.b], row.raw_line) == (
                "ok",
                values,
                None,
            ), row.text
        else:
            assert (row.status, row.raw_line) == ("malformed", row.text)


def test_byte_order_mark_is_preserved_on_first_line_of_partition(spark):
    lines_df = create_local_dataframe(
        spark, [("\ufeffa,b",)] * 2, "line_text string"
    ).repartition(1)
    parsed_df = parse_lines(lines_df, StructType.fromDDL("a string, b string"))
    assert [row.a for row in parsed_df.collect()] == ["\ufeffa"] * 2


def test_line_numbers_are_consecutive_across_file_splits(spark, configure, tmp_path):
    configure(
        {"spark.sql.files.maxPartitionBytes": 300, "spark.sql.files.openCostInBytes": 1}
    )
    lines_by_file = {
        "customers/2025-01-01/b.csv": [f"line {n}" * (n % 4) for n in range(200)],
        "term_loans/2025-01-01/a.csv": ["x" * 1000, "y"],
        "customers/2025-01-02/a.csv": ["only a header"],
    }
    for name, lines in lines_by_file.items():
        write_csv_file(tmp_path, name, *lines, ending="\r\n")
    write_csv_file(tmp_path, "customers/drafts/a.csv", "not for any day")
    unmatched, *rows = (
        landed_lines(spark, "", str(tmp_path)).orderBy("line_id").collect()
    )
    assert (unmatched.feed, unmatched.file_name, unmatched.batch_date) == (
        None,
        "customers/drafts/a.csv",
        None,
    )
    assert [(row.file_name, row.line_no, row.line_text) for row in rows] == [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, start=1)
    ]
    assert (rows[-1].feed, rows[-1].batch_date) == ("customers", day(2))


def test_unclosed_quote_rejects_only_its_own_line(
    spark, warehouse, empty_dir, tmp_path
):
    name = "term_loans/2025-01-31/loans.csv"
    drop_dir = tmp_path / "drops"
    write_csv_file(drop_dir, name, HEADER.upper(), UNCLOSED_QUOTE_LINE, VALID_LINE, "")
    read_term_loan_csv(spark, empty_dir, warehouse.folder, str(drop_dir))
    landed_df = warehouse.read("landing/term_loans")
    valid_df = landed_df.where("status = 'ok'").select(
        "account_id", "customer_id", "loan_amount"
    )
    assert row_multiset(valid_df) == row_multiset(
        [("ACC-001", 'CUST,"1"', Decimal("10.01"))]
    )
    (rejected,) = landed_df.where("status != 'ok'").collect()
    assert (rejected.file_name, rejected.line_no, rejected.raw_line) == (
        name,
        2,
        UNCLOSED_QUOTE_LINE,
    )
    audit_df = audit_landed_files(spark, empty_dir, str(drop_dir))
    assert row_multiset(audit_df) == row_multiset(
        [("term_loans", name, "equivalent", 2, 1, 0)]
    )


def test_stream_ingests_each_file_exactly_once(spark, warehouse, empty_dir, tmp_path):
    drop_dir, first, second = tmp_path / "drops", *(
        f"term_loans/{day(n)}/a.csv" for n in (1, 2)
    )
    write_csv_file(
        drop_dir, first, HEADER, VALID_LINE, "  ", UNCLOSED_QUOTE_LINE, VALID_LINE
    )
    stream_csv_ingest(spark, empty_dir, warehouse.folder, str(drop_dir))
    write_csv_file(drop_dir, second, "renamed header", VALID_LINE)
    write_csv_file(drop_dir, unmatched := "term_loans/drafts/a.csv", HEADER, VALID_LINE)
    file_stats_df = stream_csv_ingest(spark, empty_dir, warehouse.folder, str(drop_dir))
    assert row_multiset(file_stats_df.drop("feed")) == row_multiset(
        [
            (first, 2, 1, Decimal("20.02")),
            (second, 1, 0, Decimal("10.01")),
            (unmatched, 0, 1, 0),
        ]
    )
    rejected_df = warehouse.read(REJECTED_LINES).select("status", "raw_line")
    assert row_multiset(rejected_df) == row_multiset(
        [("malformed", UNCLOSED_QUOTE_LINE), ("unplaced", VALID_LINE)]
    )


def test_each_file_lands_in_raw_feed_exactly_once(
    spark, warehouse, empty_dir, tmp_path
):
    drop_dir = tmp_path / "drops"
    feeds_dir = str(tmp_path / "feeds")
    skipped, first, malformed, second = (
        f"term_loans/{day(n)}/a.csv" for n in (1, 2, 3, 4)
    )

    def land_files(on: int):
        return land_csv_files(
            spark, empty_dir, feeds_dir, str(drop_dir), day(2), evening(on)
        )

    write_csv_file(drop_dir, skipped, HEADER, VALID_LINE)
    write_csv_file(
        drop_dir,
        first,
        HEADER,
        VALID_LINE,
        UNCLOSED_QUOTE_LINE,
        VALID_LINE.replace("0001", "0003"),
    )
    write_csv_file(drop_dir, malformed, HEADER, UNCLOSED_QUOTE_LINE)
    land_files(on=3)
    load_term_loans(spark, feeds_dir, warehouse.folder)
    write_csv_file(drop_dir, second, HEADER, VALID_LINE.replace("10.005", "20"))
    file_stats_df = land_files(on=4).select("file_name", "landed_rows", "rejected_rows")
    assert row_multiset(file_stats_df) == row_multiset(
        [(first, 2, 1), (malformed, 0, 1), (second, 1, 0)]
    )

    records = (
        read_table(spark, feeds_dir, "term_loan_feed").orderBy("record_id").collect()
    )
    assert len({row.record_id for row in records}) == 3
    assert [row.ingestion_ts for row in records] == [evening(3), evening(3), evening(4)]
    loans_df = load_term_loans(spark, feeds_dir, warehouse.folder).select(
        "loan_id", "loan_amount"
    )
    assert row_multiset(loans_df) == row_multiset(
        [("L-A-0001", 20), ("L-A-0003", Decimal("10.01"))]
    )


def test_monthly_and_rolling_files_are_reingested_on_change(spark, warehouse, tmp_path):
    drop_dir = tmp_path / "drop area+"
    feeds_dir = str(tmp_path / "feeds")
    january, february = (
        f"loan_sys_a/credit_loans_2025_0{month}.csv" for month in (1, 2)
    )
    customers = "customers/customers.csv"
    unmatched = "loan_sys_a/credit_loans_2025_01 [1].csv"

    def land_files() -> Counter:
        report_df = land_csv_files(spark, "", feeds_dir, str(drop_dir))
        return row_multiset(
            report_df.select(
                "file_name", F.dayofyear("batch_date"), "status", "landed_rows"
            )
        )

    write_csv_file(drop_dir, january, HEADER, VALID_LINE, on=33)
    write_csv_file(
        drop_dir, february, HEADER, VALID_LINE.replace("10.005", "20"), on=33
    )
    write_csv_file(drop_dir, customers, "header", "CUST-001,One,Farming,US,AA", on=33)
    write_csv_file(drop_dir, unmatched, HEADER, VALID_LINE, on=33)
    initial_rows = [
        (january, 31, "landed", 1),
        (february, 33, "landed", 1),
        (customers, 33, "landed", 1),
    ]
    assert land_files() == row_multiset(
        [*initial_rows, (unmatched, None, "unplaced", 0)]
    )
    assert row_multiset(
        load_term_loans(spark, feeds_dir, warehouse.folder).select("loan_amount")
    ) == {(20,): 1}

    write_csv_file(drop_dir, january, HEADER, VALID_LINE, on=34)
    write_csv_file(
        drop_dir, february, HEADER, VALID_LINE.replace("10.005", "30"), on=34
    )
    assert (
        row_multiset([(january, 31, "unchanged", 0), (february, 34, "landed", 1)])
        < land_files()
    )
    write_csv_file(drop_dir, january, HEADER, VALID_LINE, VALID_LINE, on=35)
    assert row_multiset([*initial_rows, (january, 31, "changed", 2)]) < land_files()
    assert row_multiset(
        load_term_loans(spark, feeds_dir, warehouse.folder).select("loan_amount")
    ) == {(30,): 1}
    assert (
        audit_landed_files(spark, "", str(drop_dir)).where("feed IS NULL").first()[1]
        == unmatched
    )


def test_other_feeds_and_already_landed_files_are_not_read(
    spark, tmp_path, monkeypatch
):
    drop_dir = tmp_path / "drops"
    files_read = []
    original_text = DataFrameReader.text

    def spy_text(reader: DataFrameReader, paths: list[str]):
        files_read.append(sorted(Path(path).name for path in paths))
        return original_text(reader, paths)

    monkeypatch.setattr(DataFrameReader, "text", spy_text)
    write_csv_file(drop_dir, f"customers/{day(1)}/a.csv", "header")
    for name in ("b.csv", "c.csv"):
        write_csv_file(drop_dir, f"term_loans/{day(1)}/{name}", HEADER, VALID_LINE)
        land_csv_files(spark, "", str(tmp_path / "feeds"), str(drop_dir))
    read_term_loan_csv(spark, "", drop_dir=str(drop_dir))
    assert files_read == [["a.csv", "b.csv"], ["c.csv"], ["b.csv", "c.csv"]]


def test_interrupted_landing_resumes_on_next_run(spark, tmp_path):
    drop_dir = tmp_path / "drops"
    feeds_dir = str(tmp_path / "feeds")
    original_move = files.move

    def move_and_fail(*args) -> None:
        original_move(*args)
        raise OSError("power cut")

    for day_number in (1, 2, 3):
        write_csv_file(
            drop_dir, f"term_loans/{day(day_number)}/a.csv", HEADER, VALID_LINE
        )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="power cut"
    ):
        patch.setattr(files, "move", move_and_fail)
        land_csv_files(spark, "", feeds_dir, str(drop_dir))
    assert row_multiset(
        read_table(spark, feeds_dir, "term_loan_feed").select("batch_date")
    ) == {(day(1),): 1}
    land_csv_files(spark, "", feeds_dir, str(drop_dir))
    assert read_table(spark, feeds_dir, "term_loan_feed").count() == 3
    assert row_multiset(load_term_loans(spark, feeds_dir).select("batch_date")) == {
        (day(3),): 1
    }
    assert stream_drop_resent_rows(spark, feeds_dir).count() == 3


def test_replay_derives_batch_date_from_file_write_time(spark, tmp_path):
    monthly_file = "loan_sys_a/credit_loans_2025_01.csv"
    after_midnight = evening(2) + dt.timedelta(hours=4)
    archived_files = [
        (monthly_file, evening(1), [VALID_LINE]),
        (monthly_file, evening(1, minute=5), [VALID_LINE]),
        (monthly_file, evening(2), []),
        (monthly_file, after_midnight, [VALID_LINE, UNCLOSED_QUOTE_LINE]),
        (f"{monthly_file}.tmp", evening(2), [VALID_LINE]),
    ]
    lines = [
        {
            "path": path,
            "dropped_ts": ts,
            "line_id": 10 * i + line_no,
            "line_no": line_no,
            "line_text": text,
        }
        for i, (path, ts, texts) in enumerate(archived_files)
        for line_no, text in enumerate([HEADER, *texts], start=1)
    ]
    data_dir = write_tables(tmp_path / "data", dropped_lines=lines)
    feeds_dir = str(tmp_path / "feeds")
    for _ in range(2):
        assert row_multiset(
            replay_dropped_files(spark, data_dir, feeds_dir).drop("feed", "file_name")
        ) == row_multiset(
            [
                (day(1), evening(1), "landed", 1, 0),
                (day(1), evening(1, minute=5), "unchanged", 0, 0),
                (day(2), evening(2), "landed", 0, 0),
                (day(2), after_midnight, "changed", 1, 1),
                (None, evening(2), "unplaced", 0, 0),
            ]
        )
    deliveries_df = read_table(spark, feeds_dir, "term_loan_feed").select(
        "batch_date", "ingestion_ts"
    )
    assert row_multiset(deliveries_df) == row_multiset(
        [(day(1), evening(1)), (day(2), after_midnight)]
    )


def test_export_round_trips_special_characters(spark, tmp_path):
    texts = [
        "".join(t)
        for n in range(4)
        for t in itertools.product('a", \n\r\\#\t\0é', repeat=n)
    ]
    df = create_local_dataframe(
        spark, [(text, text) for text in [*texts, None]], "a string, b string"
    )
    assert export_table(df, str(tmp_path)) == (len(texts) + 1, 2 * sum(map(len, texts)))
    assert row_multiset(read_export(spark, str(tmp_path), df.schema)) == row_multiset(
        df
    )

    records = []
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="") as file:
            records += [(record["a"], record["b"]) for record in csv.DictReader(file)]
    assert row_multiset(records) == row_multiset((text, text) for text in [*texts, ""])


@pytest.mark.parametrize("name", ["term_loan_feed", "prior_loan"])
def test_export_round_trips_dates_decimals_and_timestamps(
    spark, awkward_dir, tmp_path, name
):
    df = read_table(spark, awkward_dir, name)
    export_table(df, str(tmp_path))
    assert row_multiset(read_export(spark, str(tmp_path), df.schema)) == row_multiset(
        df
    )


def test_export_overwrites_previous_output_only_on_success(spark, tmp_path):
    layers = {"layer": ["good", "bad"]}
    export_layers(spark, layers, lambda name: spark.range(3), str(tmp_path))
    failing_df = spark.range(1).select(
        F.raise_error("no more").cast("long").alias("id")
    )
    tables = {"good": spark.range(2), "bad": failing_df}
    good, bad = export_layers(spark, layers, tables.get, str(tmp_path)).collect()

    assert (good.status, good.row_count, good.error) == ("exported", 2, None)
    assert (bad.status, bad.row_count) == ("failed", None)
    assert "no more" in bad.error
    exported_dfs = (
        spark.read.csv(f"{tmp_path}/layer/{name}", header=True) for name in tables
    )
    assert [df.count() for df in exported_dfs] == [2, 3]
