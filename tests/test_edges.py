"""Literal cases for the cleansing rules, bands, lookups and fault matching."""

import pytest

from railscope.functions.bands import humidity_band, speed_band, temperature_band
from railscope.functions.faults import ATP
from railscope.functions.parsing import to_double, to_int
from railscope.operators.cleanse import NOISE_300T, cleanse
from railscope.operators.dictionary import read_dictionary, read_maintenance
from railscope.operators.fault_report import driver_violation_report, fault_report, split_clean_dirty
from railscope.operators.lookup import lookup
from railscope.operators.records import csv_terminated_line, drop_blank_lines, filter_keyword, parse_records
from railscope.operators.weather import classify_weather
from tests.rows import line, lines, telemetry

GOOD_TIME = "20240301101010"


def kept(spark, records):
    return [r.asDict() for r in cleanse(telemetry(spark, records)).collect()]


def test_parse_field_counts(spark):
    rec = {"atp_type": "300T", "humidity": "55"}
    texts = [line(rec, 54), line(rec, 55), line(rec, 56), line(dict(rec, humidity=""), 55), "", "   "]
    got = parse_records(lines(spark, texts), keep=("line_no",)).collect()
    assert [r.line_no for r in got] == [2, 3, 4]
    assert [r.humidity for r in got] == ["55", "55", ""]
    assert all(r.atp_type == "300T" for r in got)


def test_parse_keeps_carriage_return(spark):
    got = parse_records(lines(spark, [line({"humidity": "55"}) + "\r"])).first()
    assert got.humidity == "55\r"


@pytest.mark.parametrize("atp_type", ["300T", "300TX"])
@pytest.mark.parametrize("word", NOISE_300T)
def test_300t_noise_words_drop(spark, atp_type, word):
    assert kept(spark, [{"atp_type": atp_type, "atp_error": f"x{word}y", "data_time": GOOD_TIME}]) == []


def test_300t_times(spark):
    got = kept(spark, [
        {"atp_type": "300T", "data_time": "", "uuid": "empty"},
        {"atp_type": "300T", "data_time": "20991231235959", "uuid": "future"},
        {"atp_type": "300T", "data_time": "20240230101010", "uuid": "impossible"},
        {"atp_type": "300T", "data_time": "2024030110101", "uuid": "short"},
        {"atp_type": "200C", "data_time": "", "uuid": "other"},
    ])
    assert sorted(r["uuid"] for r in got) == ["future", "other"]


def test_failure_time_floored_on_300t_only(spark):
    failure = "当前ATP系统处于故障中"
    got = kept(spark, [
        {"atp_type": "300T", "atp_error": failure, "data_time": "20240301101010", "uuid": "a"},
        {"atp_type": "300T", "atp_error": failure, "data_time": "20240301101059", "uuid": "b"},
        {"atp_type": "300S", "atp_error": failure, "data_time": "20240301101059", "uuid": "c"},
    ])
    times = {r["uuid"]: r["data_time"] for r in got}
    assert times == {"a": "20240301101000", "b": "20240301101000", "c": "20240301101059"}


def test_300s_standby(spark):
    got = kept(spark, [
        {"atp_type": "300SATO", "atp_error": "备系", "level": "CTCS-3", "uuid": "c3"},
        {"atp_type": "300SATO", "atp_error": "备系", "level": "CTCS-2", "uuid": "c2"},
        {"atp_type": "300S", "atp_error": "xSBx", "level": "CTCS-3", "uuid": "sb"},
        {"atp_type": "300S", "atp_error": "休眠", "level": "CTCS-2", "uuid": "sleep"},
    ])
    assert [r["uuid"] for r in got] == ["c2"]


def test_h_types(spark):
    got = kept(spark, [
        {"atp_type": "300H", "atp_error": "VC2", "uuid": "300h"},
        {"atp_type": "200H", "atp_error": "VC2", "uuid": "200h"},
        {"atp_type": "200C", "atp_error": "休眠", "uuid": "200c"},
        {"atp_type": "", "uuid": "empty"},
        {"atp_type": "380H", "uuid": "380h"},
        {"atp_type": "300t", "uuid": "lower"},
    ])
    assert sorted(r["uuid"] for r in got) == ["200c", "300h", "empty", "lower"]


def test_cleanse_is_idempotent(spark, sf01):
    once = cleanse(spark.read.parquet(f"{sf01}/telemetry.parquet"))
    twice = cleanse(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_clean_dirty_split(spark):
    report = spark.createDataFrame([("2012-03",), ("3001003",), ("",)], "build_date string")
    clean, dirty = split_clean_dirty(report, "build_date")
    assert sorted(r[0] for r in clean.collect()) == ["2012-03", "3001003"]
    assert [r[0] for r in dirty.collect()] == [""]


def _values(spark, col, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(col).collect()]


def test_humidity_bands(spark):
    assert _values(spark, humidity_band("v"), ["0", "20", "21", "100", "101", ""]) == [
        "hum:0~20", "hum:0~20", "hum:20~40", "hum:80~100", "hum:数据不合法", "hum:数据不合法"]
    assert _values(spark, humidity_band("v"), ["55.5"]) == ["hum:数据不合法"]
    assert _values(spark, humidity_band("v", "double"), ["55.5"]) == ["hum:40~60"]


def test_temperature_bands(spark):
    assert _values(spark, temperature_band("v"), ["-31", "-30", "-10", "10", "50", "51", ""]) == [
        "tem:数据不合法", "tem:-30~-10", "tem:-30~-10", "tem:-10~10", "tem:30~50", "tem:数据不合法", "tem:-10~10"]
    assert _values(spark, temperature_band("v", "double"), ["NaN", "abc"]) == ["tem:-10~10", "tem:-10~10"]


def test_strict_temperature_bands_send_unparsable_text_to_invalid(spark):
    values = ["", "abc", "1.5", "-1", "15", None]
    assert _values(spark, temperature_band("v", strict=True), values) == [
        "tem:数据不合法", "tem:数据不合法", "tem:数据不合法", "tem:-10~10", "tem:10~30", "tem:数据不合法"]
    assert _values(spark, temperature_band("v", "double", strict=True), ["NaN", "abc", " 1.5", "-1"]) == [
        "tem:数据不合法", "tem:数据不合法", "tem:-10~10", "tem:-10~10"]
    assert _values(spark, temperature_band("v"), values) == [
        "tem:-10~10", "tem:-10~10", "tem:-10~10", "tem:-10~10", "tem:10~30", "tem:-10~10"]


def test_speed_bands(spark):
    assert _values(spark, speed_band("v"), ["100", "100.5", "350", "351", "NaN", "", " 88", "Infinity"]) == [
        "spe:0~100", "spe:100~200", "spe:300~350", "spe:数据不合法", "spe:数据不合法", "spe:数据不合法",
        "spe:0~100", "spe:数据不合法"]


def test_number_parsing(spark):
    assert _values(spark, to_int("v"), ["15", "+5", "-3", "15.5", " 15", "15\n", "99999999999", ""]) == [
        15, 5, -3, -1, -1, -1, -1, -1]
    assert _values(spark, to_double("v"), ["12.5", " 88", "\t7\r", "NaN", "-Infinity", "abc"]) == [
        12.5, 88.0, 7.0, -1.0, -1.0, -1.0]


def test_fault_matching_modes(spark):
    df = telemetry(spark, [{"bureau": "京", "atp_error": "司法记录单元及车载主机"}, {"bureau": "京", "atp_error": " "}])
    contains = fault_report(df, ATP, {"bureau": "bureau"}).first().asDict()
    exact = fault_report(df, ATP, {"bureau": "bureau"}, match="exact").first().asDict()
    assert contains["main"] == 1 and contains["jru"] == 0 and contains["all_error"] == 2
    assert exact["main"] == 0 and exact["jru"] == 0 and exact["all_error"] == 2


def test_driver_violations(spark):
    df = telemetry(spark, [
        {"driver_id": "D1", "driver_option": "制动", "atp_error": "车载主机", "driver_validity": "false"},
        {"driver_id": "D1", "driver_option": "制动", "atp_error": "车载主机", "driver_validity": "FALSE"},
        {"driver_id": "D1", "atp_error": "车载主机", "driver_validity": "false"},
    ])
    r = driver_violation_report(df).first().asDict()
    assert (r["data_all"], r["option_all"], r["all_error"], r["main"]) == (3, 2, 1, 1)


def test_lookup_misses_and_empty_values(spark):
    dim = spark.createDataFrame([("3001003", ""), ("3001004", "2012-03")], "key string, value string")
    df = spark.createDataFrame([("3001003",), ("3001004",), ("9999999",), ("",)], "train_id string")
    plain = {r.train_id: r.build_date for r in lookup(df, dim, "train_id", "build_date").collect()}
    kv = {r.train_id: r.build_date for r in lookup(df, dim, "train_id", "build_date", empty_is_miss=True).collect()}
    none = {r.train_id: r.build_date for r in lookup(df, dim, "train_id", "build_date", fallback=None).collect()}
    assert plain == {"3001003": "", "3001004": "2012-03", "9999999": "9999999", "": ""}
    assert kv == {"3001003": "3001003", "3001004": "2012-03", "9999999": "9999999", "": ""}
    assert none["9999999"] is None


def test_series_lookup_empty_id_misses(spark):
    dim = spark.createDataFrame([("", "blank"), ("3", "factory_3")], "key string, value string")
    df = spark.createDataFrame([("3001003",), ("",), ("5001003",)], "train_id string")
    got = {r.train_id: r.factory for r in lookup(df, dim, "train_id", "factory", by_series=True).collect()}
    assert got == {"3001003": "factory_3", "": "", "5001003": "5001003"}


def test_dictionary_last_line_wins_and_short_lines_skip(spark):
    raw = spark.createDataFrame([("/b", 1, "k|late"), ("/a", 2, "k|early"), ("/a", 1, "k|first"), ("/a", 3, "one"),
                                 ("/a", 4, ""), ("/a", 5, "k2||extra")], "path string, line_no long, line string")
    got = {r.key: r.value for r in read_dictionary(raw).collect()}
    assert got == {"k": "late", "k2": ""}


def test_maintenance_needs_four_fields(spark):
    raw = spark.createDataFrame([("/m", 1, "t1|检修|a|b"), ("/m", 2, "t1|更换|c"), ("/m", 3, "t2|检修 |a|b|z")],
                                "path string, line_no long, line string")
    got = {r.train_id: (r.action, r.detail_1, r.detail_2) for r in read_maintenance(raw).collect()}
    assert got == {"t1": ("检修", "a", "b"), "t2": ("检修 ", "a", "b")}


def test_weather_classes(spark):
    def body(cond, wind="", hum="48"):
        return '{"HeWeather6":[{"now":{"cond_txt":"%s","wind_dir":"%s","hum":"%s"}}]}' % (cond, wind, hum)

    # Made-up weather answers; number 5 is deliberately cut short to act as a corrupt body.
    df = spark.createDataFrame([(1, body("雨夹雪")), (2, body("多云", "北风")), (3, body("多云")), (4, body("", hum="30")),
                                (5, '{"HeWeather6":[{"now":{"cond_txt":"小'), (6, None), (7, "")],
                               "obs_id long, body string")
    got = {r.obs_id: (r.weather, r.humidity) for r in classify_weather(df).collect()}
    assert got == {1: ("雨", "48"), 2: ("风", "48"), 3: ("晴", "48"), 4: ("", "30"), 5: ("", ""), 6: ("", ""),
                   7: ("", "")}


def test_csv_lines_end_every_value_with_a_comma(spark):
    df = spark.createDataFrame([(1, None, "a")], "a long, b string, c string")
    assert df.select(csv_terminated_line("a", "b", "c")).first()[0] == "1,,a,"


def test_keyword_and_blank_filters(spark):
    df = lines(spark, ["a header b", "Header", "", " \t\r", "x\r", "header"])
    assert [r.line for r in filter_keyword(df).collect()] == ["a header b", "header"]
    assert [r.line for r in drop_blank_lines(df).collect()] == ["a header b", "Header", "x\r", "header"]


def test_two_sample_records_end_to_end(spark):
    # Two made-up records: one system failure to floor, one on-board computer fault.
    base = {"atp_type": "300T", "train_id": "3001003", "balise_error": "道岔", "signal_error": "电源",
            "temperature": "15", "humidity": "90", "driver_option": "", "driver_validity": "TRUE"}
    first = dict(base, bureau="哈", data_time="20150109102323", speed="11", atp_error="当前ATP系统处于故", weather="雪")
    second = dict(base, bureau="沈", data_time="20150109102324", speed="12", atp_error="车载主机", weather="雨")
    df = telemetry(spark, [first, second])
    got = sorted(r.data_time for r in cleanse(df).collect())
    assert got == ["20150109102300", "20150109102324"]
    by_train = fault_report(df, ATP, {"train_id": "train_id"}).first().asDict()
    assert (by_train["data_all"], by_train["all_error"], by_train["main"]) == (2, 2, 1)
    from railscope.operators.profiles import duration_tags

    durations = {r.tag: r.duration_ms for r in duration_tags(cleanse(df)).collect()}
    assert durations == {"hum:80~100": 24000, "tem:10~30": 24000, "wea:雪": 24000, "spe:0~100": 24000}


def test_optional_age_limit(spark):
    # as_of 2024-03-10 00:00 UTC; a one-day limit keeps the day before and any future time.
    as_of = 1710028800000
    got = cleanse(telemetry(spark, [
        {"atp_type": "300T", "data_time": "20240309120000", "uuid": "recent"},
        {"atp_type": "300T", "data_time": "20240301120000", "uuid": "old"},
        {"atp_type": "300T", "data_time": "20250101000000", "uuid": "future"},
        {"atp_type": "200C", "data_time": "20200101000000", "uuid": "other"},
    ]), as_of_ms=as_of, max_age_ms=86_400_000).collect()
    assert sorted(r.uuid for r in got) == ["future", "other", "recent"]


def test_broadcast_only_within_rows_and_bytes(spark):
    from railscope.operators.lookup import dimension_size, sized_broadcast

    dim = spark.createDataFrame([("k1", "abc"), ("k2", None), ("k3", "")], "key string, value string")
    assert dimension_size(dim) == (3, 2 + 3 + 2 + 0 + 2 + 0)
    assert dimension_size(dim, max_rows=1)[0] == 2
    assert sized_broadcast(dim) is not dim
    assert sized_broadcast(dim, max_rows=2) is dim
    assert sized_broadcast(dim, max_bytes=8) is dim
    big = spark.range(10).selectExpr("id", "repeat('x', 100) as pad")
    assert dimension_size(big) == (10, 10 * (8 + 100))
