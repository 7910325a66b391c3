"""Tests for column expressions against known values and plain Python reference implementations."""

import fnmatch
import math
import random
import struct
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from termloom.functions.dates import duration_exceeds, utc_day, utc_month
from termloom.functions.numbers import (
    average_half_even,
    average_half_up,
    big_endian_bytes,
    big_endian_double,
    double_text,
    parse_number,
)
from termloom.functions.text import (
    doc_name,
    folded,
    has_terms,
    term_count,
    terms_of,
    wildcard_regex,
)
from tests.awkward import MALFORMED_TEXTS, NUMBER_TEXTS
from tests.support import rows, settings, utc


def evaluate(spark, build_expr, *columns) -> list:
    df = spark.createDataFrame(
        pa.table({f"c{i}": list(column) for i, column in enumerate(columns)})
    )
    return [value for (value,) in rows(df.select(build_expr(*map(F.col, df.columns))))]


TOKEN_CASES = {
    " a\tb\fc  d\r\n": ("a", "b", "c", "d"),
    "A a a,": ("A", "a", "a,"),
    "c\x0bd e\xa0f g\u3000h": ("c\x0bd", "e\xa0f", "g\u3000h"),
    "c# a#b #x": ("c#", "a#b", "#x"),
    "": (),
    " \t": (),
    None: None,
}


def test_terms_split_on_only_five_whitespace_characters(spark):
    assert evaluate(spark, terms_of, TOKEN_CASES) == list(TOKEN_CASES.values())
    assert evaluate(spark, term_count, TOKEN_CASES) == [
        len(terms or ()) for terms in TOKEN_CASES.values()
    ]
    assert evaluate(spark, has_terms, TOKEN_CASES) == [
        bool(terms) for terms in TOKEN_CASES.values()
    ]


def test_doc_name_strips_fixed_length_suffix_by_code_point(spark):
    names = [
        "x.txt.segmented",
        "x.csv.segmented",
        "y" + "𠮟" * 14,
        "abcdefghij.txt",
        "a.txt",
        None,
    ]
    assert evaluate(spark, doc_name, names) == ["x", "x", "y", None, None, None]


def test_folding_normalizes_case_and_width(spark):
    terms = ["Ka", "ＫＡ", "e\u0301", "ß", "a\u3000b", None]
    assert evaluate(spark, folded, terms) == ["ka", "ka", "é", "ß", "a b", None]


def test_half_even_and_half_up_averages_differ_only_on_ties(spark):
    totals = [9, 11, 43, 49, 203, 2469, 3 * 10**13]
    counts = [8, 8, 40, 40, 200, 2, 2]
    large_avgs = ["1234.50", "15000000000000.00"]
    assert evaluate(spark, average_half_even, totals, counts) == [
        "1.12",
        "1.38",
        "1.07",
        "1.23",
        "1.01",
        *large_avgs,
    ]
    assert evaluate(spark, average_half_up, totals, counts) == [
        "1.13",
        "1.38",
        "1.08",
        "1.23",
        "1.02",
        *large_avgs,
    ]


def test_averages_match_python_rounding(spark):
    fractions = [
        (total, count) for count in range(1, 201) for total in range(4 * count)
    ]
    half_up = [
        str((Decimal(total) / count).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for total, count in fractions
    ]
    half_even = [f"{total / count:.2f}" for total, count in fractions]
    assert evaluate(spark, average_half_even, *zip(*fractions)) == half_even
    assert evaluate(spark, average_half_up, *zip(*fractions)) == half_up


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_plain_decimals(spark, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert repr(evaluate(spark, parse_number, NUMBER_TEXTS)) == repr(
            [float(text) for text in NUMBER_TEXTS]
        )
        assert set(evaluate(spark, parse_number, MALFORMED_TEXTS)) == {None}


def test_double_text_switches_to_scientific_notation_at_thresholds(spark):
    texts = [
        "1.5",
        "2.0",
        "-0.0",
        "0.001",
        "1.0E-4",
        "9999999.0",
        "1.0E7",
        "1.2345678E7",
        "2.0E23",
        "NaN",
        "-Infinity",
    ]
    assert evaluate(spark, double_text, map(float, texts)) == texts


def test_double_text_uses_shortest_representation(spark):
    rng = random.Random(1)
    values = [
        float(f"{rng.randint(1, 10 ** rng.randint(1, 15))}e{rng.randint(-40, 40)}")
        for _ in range(20_000)
    ]
    assert list(map(Decimal, evaluate(spark, double_text, values))) == [
        Decimal(repr(value)) for value in values
    ]


def test_binary_doubles_decode_exactly(spark):
    rng = random.Random(2)
    edge_cases = [
        0.0,
        -0.0,
        5e-324,
        -2.2250738585072014e-308,
        1.7976931348623157e308,
        math.inf,
        math.nan,
    ]
    encoded = [rng.randbytes(8) for _ in range(5_000)] + [
        struct.pack(">d", value) for value in edge_cases
    ]
    expected = [
        value if math.isfinite(value) else None
        for (value,) in struct.iter_unpack(">d", b"".join(encoded))
    ]
    assert repr(evaluate(spark, big_endian_double, encoded)) == repr(expected)
    assert (
        evaluate(spark, big_endian_double, [b"", bytes(7), b"\xff" * 9, None])
        == [None] * 4
    )


def test_binary_doubles_encode_exactly(spark):
    powers = [math.ldexp(1, exponent) for exponent in range(-1074, 1024)]
    samples = filter(
        math.isfinite, struct.unpack(">3000d", random.Random(4).randbytes(24_000))
    )
    values = [
        -0.0,
        1.7976931348623157e308,
        *samples,
        *powers,
        *(math.nextafter(power, 0) for power in powers),
    ]
    assert evaluate(spark, big_endian_bytes, values) == [
        struct.pack(">d", value) for value in values
    ]
    assert evaluate(spark, big_endian_bytes, [math.inf, math.nan, None]) == [None] * 3


def test_wildcard_regex_matches_fnmatch(spark):
    rng = random.Random(3)
    alphabet = "aab𠮟.\\%_$^(){}+|]-\u2028"
    terms = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(5_000)]
    patterns = [
        "".join(rng.choice([char, char, char + "*", "*", "?", "a"]) for char in term)
        for term in terms
    ]
    matches = evaluate(
        spark,
        lambda term, pattern: F.regexp_like(term, wildcard_regex(pattern)),
        terms,
        patterns,
    )
    assert matches == list(map(fnmatch.fnmatchcase, terms, patterns))


def test_wildcard_regex_avoids_catastrophic_backtracking(spark):
    matches = evaluate(
        spark,
        lambda term: F.regexp_like(term, wildcard_regex(F.lit("*a" * 30 + "b"))),
        ["a" * 2_000],
    )
    assert matches == [False]


def test_day_and_month_truncation_uses_utc(spark):
    timestamps = [
        utc(2, 29, 23),
        utc(3, 1),
        utc(1, 1).replace(year=1970) - timedelta(microseconds=1),
    ]
    assert evaluate(spark, utc_day, timestamps) == [
        date(2024, 2, 29),
        date(2024, 3, 1),
        date(1969, 12, 31),
    ]
    assert evaluate(spark, utc_month, timestamps) == [
        date(2024, 2, 1),
        date(2024, 3, 1),
        date(1969, 12, 1),
    ]


def test_duration_exceeds_has_microsecond_precision(spark):
    starts = [utc(3, 10), utc(3, 10), None]
    ends = [utc(3, 11), utc(3, 11, microsecond=1), utc(3, 11)]
    exceeded = evaluate(
        spark,
        lambda start, end: duration_exceeds(start, end, timedelta(days=1)),
        starts,
        ends,
    )
    assert exceeded == [False, True, None]
