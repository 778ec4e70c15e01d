"""Timestamps are truncated and formatted in UTC, even though the test session uses another time zone."""

from pyspark.sql.functions import col

from apronlog.functions import times
from tests.support.rows import create_df

ISO_TIMESTAMPS_BY_MICROS = {
    0: "1970-01-01T00:00:00Z",
    -1: "1969-12-31T23:59:59.999999Z",
    -1000: "1969-12-31T23:59:59.999Z",
    1_735_725_600_120_000: "2025-01-01T10:00:00.120Z",
    1_735_725_600_000_100: "2025-01-01T10:00:00.000100Z",
    1_741_487_400_000_000: "2025-03-09T02:30:00Z",
    -12_219_724_800_000_000: "1582-10-10T00:00:00Z",
    times.EARLIEST_MICROS: "0001-01-01T00:00:00Z",
    times.LATEST_MICROS: "9999-12-31T23:59:59.999999Z",
    times.EARLIEST_MICROS - 1: None,
    times.LATEST_MICROS + 1: None,
    -(2**63): None,
    None: None,
}


def evaluate(spark, transform):
    df = create_df(
        spark,
        [{"micros": micros} for micros in ISO_TIMESTAMPS_BY_MICROS],
        "micros BIGINT",
    )
    return dict(
        df.select("micros", transform(times.from_epoch_micros(col("micros")))).collect()
    )


def test_formats_iso_timestamp(spark):
    assert evaluate(spark, times.iso_text) == ISO_TIMESTAMPS_BY_MICROS


def test_extracts_utc_date(spark):
    actual = evaluate(spark, lambda timestamp: times.utc_date(timestamp).cast("string"))
    assert actual == {
        micros: text and text[:10] for micros, text in ISO_TIMESTAMPS_BY_MICROS.items()
    }


def test_truncates_to_hour(spark):
    actual = evaluate(
        spark,
        lambda timestamp: times.iso_text(
            times.truncate_timestamp(timestamp, times.HOUR)
        ),
    )
    assert actual == {
        micros: text and f"{text[:13]}:00:00Z"
        for micros, text in ISO_TIMESTAMPS_BY_MICROS.items()
    }
