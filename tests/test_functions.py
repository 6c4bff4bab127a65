"""Test column expressions against hand-computed values and the Python standard library."""

import csv
import hmac
import json
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.functions import labels, numbers, times
from ordermill.functions.csv_text import parse_csv_fields, split_csv_lines
from ordermill.functions.masking import hmac_sha256, mask
from ordermill.functions.payloads import is_json_null, get_json_field, with_json_object
from ordermill.session import create_small_df
from tests.support.awkward import CONTACT_CHANGES, PAYLOADS
from tests.support.rows import amount


def evaluate(spark, expression, schema, *columns):
    """Evaluate ``expression`` over the given column values and return one result per row."""
    df = create_small_df(spark, zip(*columns), schema)
    return [value for (value,) in df.select(expression).collect()]


def test_safe_divide_guards_only_the_denominator(spark):
    operands = ([1, 1, 1, None, 0], [2, 0, None, 2, 0])
    quotients = F.array(
        numbers.safe_divide("a", "b"), numbers.safe_divide("a", "b", default=-1)
    )
    actual = evaluate(spark, quotients, "a int, b int", *operands)
    assert actual == [[0.5, 0.5], [0, -1], [0, -1], [None, None], [0, -1]]


def test_rate_uses_exact_half_up_rounding(spark):
    pairs = [
        (count, total) for total in (1, 3, 32, 160, 800) for count in range(total + 1)
    ]
    actual = evaluate(spark, numbers.rate("a", "b"), "a int, b int", *zip(*pairs))
    assert actual == [
        (Decimal(a) / b).quantize(amount("0.0001"), ROUND_HALF_UP) for a, b in pairs
    ]


def test_money_sum_and_mean_preserve_decimal_precision(spark):
    values = ["900719925474099.31", "0.01", "-0.07", "0.01", None]
    agg_df = create_small_df(
        spark, [[amount(value)] for value in values], "a decimal(18,2)"
    ).agg(
        numbers.money_sum("a"),
        numbers.rounded_mean("a", numbers.MONEY_TYPE, places=2),
        numbers.rounded_mean(-F.col("a"), numbers.MONEY_TYPE, places=2),
    )
    mean = amount("225179981368524.82")
    assert tuple(agg_df.first()) == (amount("900719925474099.26"), mean, -mean)


def test_customer_tier_lower_bounds_are_inclusive(spark):
    revenues = map(
        amount, [1_000_000, "999999.99", 500_000, 100_000, "99999.99", -1, None]
    )
    tiers = evaluate(spark, labels.customer_tier("a"), "a decimal(18,2)", revenues)
    assert tiers == ["Platinum", "Gold", "Gold", "Silver", "Bronze", "Bronze", "Bronze"]


def test_every_rfm_score_maps_to_expected_segment(spark):
    scores_per_segment = {
        "Lost": 2,
        "At Risk": 2,
        "Potential Loyalists": 3,
        "Loyal Customers": 3,
        "Champions": 3,
    }
    segments = evaluate(spark, labels.rfm_segment("a"), "a int", range(3, 16))
    assert segments == [
        segment for segment, n in scores_per_segment.items() for _ in range(n)
    ]


def test_truncates_dates_to_month_and_quarter(spark):
    periods = F.array(times.truncate_to_month("a"), times.truncate_to_quarter("a"))
    actual = evaluate(spark, periods, "a date", [date(2020, 5, 17), None])
    assert actual == [[date(2020, 5, 1), date(2020, 4, 1)], [None, None]]


def test_to_utc_ntz_ignores_session_time_zone(large_scale):
    dst_gap_and_overlap = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 30, 0, 1),
    ]
    utc_strings = [f"{timestamp}Z" for timestamp in dst_gap_and_overlap]
    actual = evaluate(
        large_scale, times.to_utc_ntz(F.to_timestamp("a")), "a string", utc_strings
    )
    assert actual == dst_gap_and_overlap


@pytest.mark.parametrize("length", [3, 64, 100])
def test_hmac_sha256_matches_standard_library(spark, length):
    key = bytes(range(length))
    texts = ["", "größe", "x" * 500]
    actual = evaluate(spark, hmac_sha256("a", key), "a string", [*texts, None])
    assert actual == [
        *[hmac.new(key, text.encode(), "sha256").hexdigest() for text in texts],
        None,
    ]


def test_mask_depends_on_secret_and_purpose(spark):
    # These secrets are dummy test values.
    masks = F.array(
        mask("a", "one", "name"), mask("a", "one", "phone"), mask("a", "two", "name")
    )
    first, second = evaluate(spark, masks, "a string", ["Studio", "Studio"])
    assert first == second and len(set(first)) == 3
    with pytest.raises(ValueError, match="secret"):
        mask("a", "", "name")


def test_splits_csv_lines_only_on_lf_and_crlf(spark):
    [lines] = evaluate(
        spark, split_csv_lines("a"), "a string", ['a\r\n\nb\rc\r\r\n"d\ne"\n']
    )
    assert lines == ["a", "", "b\rc\r", '"d', 'e"', ""]


def test_csv_parsing_matches_strict_csv_reader(spark):
    valid = [
        "a,,b,",
        '"a, b",""',
        '"say ""hi""",6" print',
        ' "a",b',
        '"' + 'x""' * 50_000 + '"',
    ]
    # The malformed records are synthetic.
    malformed = ['a,"open', '"a"b,c', '"a""']
    actual = evaluate(spark, parse_csv_fields("a"), "a string", valid + malformed)
    assert actual == [*csv.reader(valid, strict=True), None, None, None]


def parse_strict_json_object(text):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        document = json.loads(
            text or "", object_pairs_hook=reject_duplicate_keys, parse_constant=int
        )
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


def test_payload_parsing_matches_strict_json_parser(spark):
    # All malformed payloads are synthetic.
    malformed = [
        '{"a": 1}]',
        '{"a": 1}, {"b": 2}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
    ]
    texts = [
        *PAYLOADS,
        *CONTACT_CHANGES,
        *malformed,
        json.dumps({"a": "x" * 10**6, "channel": "end"}),
    ]
    parsed_df = with_json_object(
        create_small_df(spark, zip(texts), "text string"), "text", "document"
    )
    result_df = parsed_df.select(
        F.col("document").isNotNull(),
        get_json_field("document", "channel", "string"),
        get_json_field("document", "photos", "bigint"),
        is_json_null("document", "channel"),
    )

    def get_expected_row(text):
        document = parse_strict_json_object(text)
        channel, photos = (
            (document or {}).get(key, ...) for key in ("channel", "photos")
        )
        return (
            document is not None,
            channel if isinstance(channel, str) else None,
            photos if isinstance(photos, int) and -(2**63) <= photos < 2**63 else None,
            channel is None,
        )

    assert [tuple(row) for row in result_df.collect()] == [
        get_expected_row(text) for text in texts
    ]
