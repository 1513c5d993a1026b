from datetime import date, datetime

from pyspark.sql import functions as F

from brookmill.functions import arrays, times
from brookmill.functions.sql_functions import (
    NAME_LENGTH,
    SqlFunction,
    build_domain_url_function,
)
from tests.compare import assert_rows, rows_of

MAX_INT = 2**31 - 1
MAX_BIGINT = 2**63 - 1


def test_converts_epoch_seconds_to_utc_hour_date_and_month(frame):
    epoch_df = frame(
        "s BIGINT",
        [
            (1_709_251_199,),
            (-1,),
            (times.MAX_EPOCH_SECONDS,),
            (times.MAX_EPOCH_SECONDS + 1,),
            (-(2**63),),
            (None,),
        ],
    )
    timestamp_df = epoch_df.select(times.epoch_to_timestamp("s").alias("t"))
    assert_rows(
        timestamp_df.select(
            times.utc_hour("t"), times.utc_date("t"), times.utc_month("t")
        ),
        [
            (datetime(2024, 2, 29, 23), date(2024, 2, 29), "2024-02"),
            (datetime(1969, 12, 31, 23), date(1969, 12, 31), "1969-12"),
            (datetime(9999, 12, 31, 23), date(9999, 12, 31), "9999-12"),
            *[(None, None, None)] * 3,
        ],
    )


def test_format_epoch_uses_session_time_zone(frame, configure):
    configure("spark.sql.session.timeZone", "+02:00")
    epoch_df = frame("s BIGINT", [(0,), (1_709_251_199_000,)])
    assert_rows(
        epoch_df.select(times.format_epoch("s"), times.format_epoch("s", "HH'h'")),
        [("1970-01-01 02:00:00", "02h"), (None, None)],
    )


def test_array_arithmetic_preserves_nulls_and_does_not_overflow(frame):
    df = frame(
        "k BIGINT, flat ARRAY<INT>, nested ARRAY<ARRAY<INT>>",
        [
            (MAX_BIGINT, [None, MAX_INT], [[1, -1, None], None, []]),
            (1, [], []),
            (1, None, None),
        ],
    )
    assert_rows(
        df.select(
            arrays.add_to_each("flat", 1),
            arrays.add_position("flat"),
            arrays.add_to_each_nested("nested", F.col("k")),
        ),
        [
            ([None, 2**31], [None, 2**31], [[None, MAX_BIGINT - 1, None], None, []]),
            ([], [], []),
            (None, None, None),
        ],
    )


def test_same_seed_produces_same_random_integers(spark):
    random_df = spark.range(200, numPartitions=2).select(
        arrays.random_integers([1, 2, 1], 10)
    )
    rows = [row[0] for row in rows_of(random_df)]
    assert all(first == third for first, _, third in rows) and any(
        first != second for first, second, _ in rows
    )
    assert {first for first, *_ in rows} == set(range(10))


def test_url_function_is_replaced_when_registered_again(spark, frame):
    # The email addresses are synthetic test data.
    emails_df = frame(
        "email STRING", [("a@B.example ",), ("a@b@c",), ("a@",), ("nobody",), (None,)]
    )
    build_domain_url_function("old:").register(spark)
    build_domain_url_function("it's/").register(spark)
    assert_rows(
        emails_df.selectExpr("get_url(email)"),
        [("it's/B.example ",), ("it's/b",), ("it's/",), (None,), (None,)],
    )


def test_name_length_counts_code_points(spark, frame):
    NAME_LENGTH.register(spark)
    names_df = frame("name STRING", [(" é🙂",), ("",), (None,)])
    assert_rows(names_df.selectExpr("get_name_length(name)"), [(4,), (0,), (None,)])


def test_function_can_be_registered_in_database(spark, warehouse):
    SqlFunction("twice", "n INT", "BIGINT", "2 * n").register(spark, warehouse.database)
    assert spark.sql(f"SELECT {warehouse.database}.twice(21) AS n").first().n == 42
