import datetime as dt

from pyspark.sql import functions as F

from txlake.functions.casts import instant_text, to_date_lenient, to_date_strict, to_double, to_timestamp_utc
from txlake.functions.phones import classify_msisdn, is_valid_msisdn, normalize_msisdn


def one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_amounts_parse_only_plain_numbers(spark):
    got = one_col(spark, ["1000.50", " 12 ", "-1e3", "+2.5E+2", "12 345", "1,500.00", "n.d.", "NaN", "Infinity", "1d",
                          "12.", ".5", None, "", "1e999", "12\u2028"], to_double)
    assert got == [1000.5, 12.0, -1000.0, 250.0] + [None] * 12


def test_timestamps_accept_iso_forms_in_utc(spark):
    got = one_col(spark, ["2026-01-01 12:00:00", "2026-01-01T12:00:00Z", "2026-01-01 12:00:00+01:00",
                          "2026-01-01 12:00:00.250", "01/02/2026 12:00", "2026-02-30 12:00:00", None], to_timestamp_utc)
    assert got[:4] == [dt.datetime(2026, 1, 1, 12), dt.datetime(2026, 1, 1, 12), dt.datetime(2026, 1, 1, 11),
                       dt.datetime(2026, 1, 1, 12, 0, 0, 250000)]
    assert got[4:] == [None, None, None]


def test_white_space_around_values_is_dropped_without_copying_them(spark):
    around = [" \t{}\r\n", "\x0b{}\f ", "{}\u00a0", "x{}"]
    for fn, text, value in ((to_double, "-2.5", -2.5), (to_timestamp_utc, "2026-01-01 12:00:00", dt.datetime(2026, 1, 1, 12)),
                            (to_date_strict, "2026-01-05", dt.date(2026, 1, 5))):
        assert one_col(spark, [a.format(text) for a in around], fn) == [value, value, None, None]
        plan = spark.range(1).select(fn(F.col("id").cast("string")))._jdf.queryExecution().analyzed().toString()
        assert "regexp_replace" not in plan


def test_dates_need_a_real_calendar_day(spark):
    assert one_col(spark, ["2026-01-05", "2026/01/05", "1990", "1990-05-12 junk", "0000-00-00"], to_date_strict) == [
        dt.date(2026, 1, 5), None, None, None, None]
    assert one_col(spark, ["1990-05-12", "1990-05-12 10:00:00", "1988-02-30", "12/05/1988", "unknown", " 1919-12-31 "],
                   to_date_lenient) == [dt.date(1990, 5, 12), dt.date(1990, 5, 12), None, None, None, dt.date(1919, 12, 31)]


def test_phone_normalisation_cases(spark):
    raw = ["+224 737197273", "00224737197273", "224737197273", "+224737197273", None, " ", "\t+221 77\t", "0022177"]
    got = one_col(spark, raw, normalize_msisdn)
    assert got == ["+224737197273"] * 4 + [None, "+", "+22177", "+22177"]
    again = one_col(spark, got, normalize_msisdn)
    assert again == got


def test_phones_in_international_form_are_not_rewritten(spark):
    plan = spark.range(1).select(normalize_msisdn(F.lit("+221770000001")))._jdf.queryExecution().analyzed().toString()
    assert plan.index("RLIKE(+221770000001") < plan.index("regexp_replace")
    assert one_col(spark, ["+22177\n", "+221\u00a077", "+"], normalize_msisdn) == ["+22177", "+221\u00a077", "+"]


def test_phone_normalisation_keeps_twenty_characters_after_00(spark):
    assert one_col(spark, ["00" + "1234567890" * 3], normalize_msisdn) == ["+" + ("1234567890" * 2)]


def test_phone_validation_lengths(spark):
    values = ["+" + "1" * 9, "+" + "1" * 10, "+" + "1" * 15, "+" + "1" * 16, "+2217O0000001", None]
    assert one_col(spark, values, is_valid_msisdn) == [False, True, True, False, False, None]


def test_phone_classes(spark):
    values = [None, " +221770000001 ", "00221770000001", "+221 77 000", "221770000001", "", " ", "+22177O000000"]
    assert one_col(spark, values, classify_msisdn) == [
        "NULL", "E164_VALID", "PREFIX_00", "CONTAINS_SPACE", "MISSING_PLUS", "OTHER_INVALID", "OTHER_INVALID",
        "OTHER_INVALID"]


def test_instant_text():
    assert instant_text(dt.datetime(2026, 4, 2, 6, tzinfo=dt.timezone.utc)) == "2026-04-02T06:00:00+00:00"
    assert instant_text(dt.datetime(2026, 4, 2, 6, 0, 0, 5000, tzinfo=dt.timezone.utc)) == "2026-04-02T06:00:00.005000+00:00"
