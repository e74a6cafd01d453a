"""Test column expressions against NumPy and the standard library."""

import csv
import math
import random
from datetime import date, datetime
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.functions import csv_text, geo, names, numbers, times
from tests.building import NAN


def evaluate_expression(spark, data_type: str, values, expression) -> list:
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(expression(F.col("value"))).collect()]


def test_to_hundredths_matches_numpy_rounding_on_ties(spark):
    values = [thousandths / 1000 for thousandths in range(-20005, 20005, 5)]
    assert (
        evaluate_expression(spark, "double", values, numbers.to_hundredths)
        == np.round(values, 2).tolist()
    )


def test_to_hundredths_normalizes_negative_zero(spark):
    [result] = evaluate_expression(spark, "double", [-0.004], numbers.to_hundredths)
    assert math.copysign(1, result) == 1


def test_null_and_nan_are_treated_as_missing(spark):
    assert evaluate_expression(spark, "double", [None, NAN, 1.5], numbers.present) == [
        None,
        None,
        1.5,
    ]
    assert evaluate_expression(
        spark, "double", [None, NAN, 1.5], numbers.zero_filled
    ) == [0.0, 0.0, 1.5]


def test_constant_column_has_zero_stddev_and_null_correlation_across_partitions(spark):
    df = spark.range(0, 1000, 1, 7).select(
        F.col("id").cast("double"), (F.col("id") * 0 + 0.1).alias("flat")
    )
    assert tuple(
        df.agg(numbers.sample_stddev("flat"), numbers.pearson("id", "flat")).first()
    ) == (0.0, None)
    assert df.limit(1).agg(numbers.sample_stddev("id")).first()[0] is None


def test_slug_generation_and_file_name_round_trip(spark):
    cities = ["New York", " São  Paulo ", "ЁЖ", "a_B"]
    slugs = ["new_york", "_são__paulo_", "ёж", "a_b"]
    assert evaluate_expression(spark, "string", cities, names.slug_of) == slugs
    assert (
        evaluate_expression(
            spark,
            "string",
            slugs,
            lambda slug: names.file_name_to_slug(names.slug_to_file_name(slug)),
        )
        == slugs
    )


def test_star_name_derives_city_name_from_file_name(spark):
    expected = {
        "meteo_new_york.csv": "New York",
        "meteo_saint-denis.csv": "Saint-Denis",
        "meteo_meteo_são_paulo.csv.csv": "São Paulo",
        "l'ÉTANG_2nd_": "L'Étang 2Nd ",
        "meteo_.csv": "",
    }
    assert evaluate_expression(spark, "string", expected, names.star_name) == list(
        expected.values()
    )


def test_title_case_matches_python(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abZÉéжЖ\u0301 -'2(", k=rng.randrange(12)))
        for _ in range(500)
    ]
    assert evaluate_expression(spark, "string", texts, names.title_case) == [
        text.title() for text in texts
    ]


def test_parses_only_valid_dates_and_timestamps(spark):
    invalid_dates = [
        "2021-02-29",
        "2020-1-1",
        "2020",
        "2020-01-01 ",
        "2020-01-01\n",
        "0000-01-01",
        "",
        None,
    ]
    assert evaluate_expression(
        spark, "string", ["2020-02-29", *invalid_dates], times.parse_date
    ) == [date(2020, 2, 29), *[None] * 8]
    timestamps = [
        "2025-03-09T02:30",
        "2025-03-09T24:00",
        "2025-03-09T02:60",
        "2025-03-09T02:30:00",
        "2025-03-09",
    ]
    parse_timestamps = partial(times.parse_times, pattern=times.MINUTE_PATTERN)
    actual = evaluate_expression(
        spark,
        "array<string>",
        [[timestamp] for timestamp in timestamps],
        parse_timestamps,
    )
    assert actual == [[datetime(2025, 3, 9, 2, 30)], *[None] * 4]


def test_parse_times_returns_null_if_any_element_is_invalid(spark):
    valid_date = "2020-02-29"
    invalid_dates = [
        "2021-02-29",
        "2020-1-1",
        "2020",
        f"{valid_date} ",
        f"{valid_date},",
        f"{valid_date},{valid_date}",
        valid_date * 2,
        "",
        None,
    ]
    arrays = [
        [],
        [valid_date, valid_date],
        *([valid_date, text] for text in invalid_dates),
        *([text] for text in invalid_dates),
    ]
    actual = evaluate_expression(
        spark,
        "array<string>",
        arrays,
        partial(times.parse_times, pattern=times.DAY_PATTERN),
    )
    assert actual == [
        [],
        [datetime(2020, 2, 29)] * 2,
        *[None] * (2 * len(invalid_dates)),
    ]


def test_to_epoch_micros_ignores_session_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2025, 3, 9, 2, 30),
    ]
    assert evaluate_expression(
        spark, "timestamp_ntz", timestamps, lambda _: times.to_epoch_micros("value")
    ) == [-1, 1741487400_000000]


def test_split_cells_matches_stdlib_csv_reader(spark):
    rng = random.Random(2)
    lines = [
        "".join(rng.choices('ab ,,""é\\', k=rng.randrange(1, 14))) for _ in range(2000)
    ]
    lines.append('"' + 'x""' * 50_000 + '",y')
    assert evaluate_expression(spark, "string", lines, csv_text.split_cells) == [
        next(csv.reader([line])) for line in lines
    ]


def test_parse_number_accepts_only_finite_decimals(spark):
    assert evaluate_expression(
        spark, "string", ["-1.5", "1e-05", ".5", "7."], csv_text.parse_number
    ) == [-1.5, 1e-5, 0.5, 7]
    invalid_numbers = ["NaN", "inf", "1e999", "1d", "0x1p3", "n/a", "", None]
    assert evaluate_expression(
        spark, "string", invalid_numbers, csv_text.parse_number
    ) == [None] * len(invalid_numbers)


def test_distance_across_antimeridian_and_pole(spark):
    def compute_distance(coords):
        return geo.distance_km(
            geo.make_site(coords[0], coords[1]), geo.make_site(coords[2], coords[3])
        )

    point_pairs = [
        [0.0, 179.5, 0.0, -179.5],
        [89.5, 0.0, 89.5, 180.0],
        [90.0, 5.0, 90.0, 99.0],
        [0.0, 0.0, 0.0, 180.0],
    ]
    km_per_degree = geo.EARTH_RADIUS_KM * math.pi / 180
    assert evaluate_expression(
        spark, "array<double>", point_pairs, compute_distance
    ) == pytest.approx([km_per_degree, km_per_degree, 0, 180 * km_per_degree])
