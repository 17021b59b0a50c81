from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import settings as example_settings
from hypothesis import strategies as st

from salesmill.functions.measures import seconds_between
from salesmill.functions.parsing import money, valid_time, whole_number
from tests import brute_force
from tests.support import create_df, records, settings


def parse(spark, parser, texts):
    df = create_df(spark, "text string", [[text] for text in texts])
    return {
        row["text"]: row["value"]
        for row in records(df.withColumn("value", parser("text")))
    }


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(spark, request):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_money_rounds_half_away_from_zero(spark, any_ansi_mode):
    amounts = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1e2": "100",
        " 7.5 ": "7.5",
        "+.5": "0.5",
        "5.": "5",
    }
    amounts |= {"5E-3": "0.01", "0e99": "0", "1e-999999999": "0"}
    amounts |= {"99999999.994": "99999999.99", "0." + "4" * 60: "0.44"}
    assert parse(spark, money, amounts) == {
        text: Decimal(amount) for text, amount in amounts.items()
    }


def test_invalid_money_parses_to_null(spark, any_ansi_mode):
    texts = [
        "1,234.50",
        "$9",
        "abc",
        "",
        " ",
        ".",
        "NaN",
        "1_000",
        "1d",
        "\t1",
        "1\n",
        "٣",
        None,
    ]
    texts += ["99999999.995", "1e999"]
    assert parse(spark, money, texts) == dict.fromkeys(texts)


def test_integer_parsing(spark, any_ansi_mode):
    expected = {" 12 ": 12, "+007": 7, "-2147483648": -(2**31), "0" * 30 + "1": 1}
    expected |= dict.fromkeys(
        ["12.0", "12.7", "1e2", "2147483648", "", "-", "1 2", "12\n", None]
    )
    assert parse(spark, whole_number, expected) == expected


def test_timestamp_parsing(spark, any_ansi_mode):
    valid = [
        "2024-02-29",
        "2023-03-12 02:30:00",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31 23:59:59",
    ]
    invalid = [
        "2023-02-29",
        "0000-01-01",
        "2023-1-1",
        "2023-01-01T10:00:00",
        "2023-01-01 24:00:00",
        " 2023-01-01",
    ]
    invalid += [
        "2023-01-01 23:59:60",
        "2023-01-01 10:00",
        "2023-01-01\n",
        "01/02/2023",
        "2023",
        None,
    ]
    expected = {text: datetime.fromisoformat(text) for text in valid} | dict.fromkeys(
        invalid
    )
    assert parse(spark, valid_time, expected) == expected


def test_seconds_between_ignores_dst_transitions(spark):
    df = create_df(spark, "first string, second string", [["2023-03-12", "2023-03-13"]])
    assert (
        df.select(seconds_between(valid_time("first"), valid_time("second"))).first()[0]
        == 86_400
    )


@example_settings(max_examples=10, deadline=None, derandomize=True)
@given(st.lists(st.text("0123459.+-eE ", max_size=9), min_size=100, max_size=200))
def test_numeric_parsers_match_python_reference(spark, texts):
    assert parse(spark, money, texts) == {
        text: brute_force.money(text) for text in texts
    }
    assert parse(spark, whole_number, texts) == {
        text: brute_force.whole_number(text) for text in texts
    }
