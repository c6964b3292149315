"""Tests for strict value parsing and declarative feed column mappings."""

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanloom.functions.money import MONEY, RATE
from loanloom.functions.parsing import parse_value
from loanloom.operators.mapping import ColumnMapping, apply_mapping
from loanloom.plans.structured.customers import load_customer_demographics
from loanloom.plans.structured.leases import onboard_lease_feed
from loanloom.sources.literal import create_local_dataframe
from loanloom.sources.schemas import DATE, INT, STRUCTURED_LOAN
from tests.support import customer, day, evening, create_input_df, write_tables

PARSING_CASES = {
    DATE: {
        "2024-02-29": dt.date(2024, 2, 29),
        "0001-01-01": dt.date(1, 1, 1),
        **dict.fromkeys(
            ["2025-02-29", "2025-1-05", "0000-01-01", "2025-01-05T", "2025-01-05\n"]
        ),
    },
    MONEY: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 60: Decimal("1.00"),
        "0" * 60 + "7": Decimal(7),
        "9999999999999.994": Decimal("9999999999999.99"),
        **dict.fromkeys(
            ["9999999999999.995", "9" * 60, "1e3", "+1", "1.", ".5", "１", "1\n"]
        ),
    },
    RATE: {
        "0.12345": Decimal("0.1235"),
        "0." + "0" * 60 + "9": Decimal(0),
        "9.99995": None,
    },
    INT: {
        "-007": -7,
        "2147483647": 2147483647,
        **dict.fromkeys(["2147483648", "2.0", "3 ", "-"]),
    },
}


@pytest.mark.parametrize("ansi", [True, False])
@pytest.mark.parametrize("data_type", PARSING_CASES, ids=str)
def test_parses_only_well_formed_in_range_values(spark, configure, data_type, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    input_df = create_local_dataframe(
        spark, [(text,) for text in PARSING_CASES[data_type]], "text string"
    )
    parsed_df = input_df.select("text", parse_value(F.col("text"), data_type))
    assert dict(parsed_df.collect()) == PARSING_CASES[data_type]


def test_mapping_rejects_unknown_columns(spark):
    with pytest.raises(ValueError, match="loan_idd"):
        ColumnMapping(STRUCTURED_LOAN, renames={"contract_no": "loan_idd"})
    mapping = ColumnMapping(STRUCTURED_LOAN, renames={"number": "loan_id"})
    with pytest.raises(ValueError, match="number"):
        apply_mapping(create_input_df(spark, "lease_feed", []), mapping)


def test_onboards_source_system_from_mapping_file(spark, tmp_path):
    lease = {"record_id": 1, "batch_date": day(1), "ingestion_ts": evening(1)}
    lease |= {"acct_ref": "K-1", "start_dt": "31.12.2024", "financed": "about 5"}
    mapping = {
        "renames": {
            "acct_ref": "loan_id",
            "start_dt": "origination_date",
            "financed": "loan_amount",
        },
        "constants": {"source_system": "D"},
        "date_layout": "dd.MM.yyyy",
    }
    (tmp_path / "mapping.json").write_text(json.dumps(mapping))
    data_dir = write_tables(tmp_path, lease_feed=[lease])
    [row] = onboard_lease_feed(
        spark, data_dir, mapping_file=f"{tmp_path}/mapping.json"
    ).collect()
    assert (row.source_system, row.loan_id, row.origination_date) == (
        "D",
        "K-1",
        day(0),
    )
    assert (row.loan_amount, row.failed_fields) == (None, 1)


@pytest.mark.parametrize(("trim", "country"), [(True, "US"), (False, " US")])
def test_whitespace_trimming_is_optional(spark, tmp_path, trim, country):
    data_dir = write_tables(tmp_path, customer_feed=[customer(1, nation=" US")])
    [row] = load_customer_demographics(spark, data_dir, trim=trim).collect()
    assert row.customer_country_cd == country
