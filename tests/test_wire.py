"""Wire codec tests: a plain-Python reading of the protobuf wire format gives the expected values."""

from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

from railscope.operators.records import record_line
from railscope.operators.wire import DATA_MESSAGE
from railscope.plans import wire


def _varint(buf, i):
    shift = value = 0
    while True:
        if i >= len(buf):
            raise ValueError("truncated varint")
        b = buf[i]
        i += 1
        value |= (b & 0x7F) << shift
        if not b & 0x80:
            return value, i
        shift += 7


def parse_fields(buf):
    """Field number -> last value (int or bytes) of a protobuf message; raises on bad framing."""
    out, i = {}, 0
    while i < len(buf):
        key, i = _varint(buf, i)
        number, wire_type = key >> 3, key & 7
        if number == 0:
            raise ValueError("field 0")
        if wire_type == 0:
            out[number], i = _varint(buf, i)
        elif wire_type == 2:
            n, i = _varint(buf, i)
            if i + n > len(buf):
                raise ValueError("truncated bytes")
            out[number], i = bytes(buf[i:i + n]), i + n
        elif wire_type == 1:
            i += 8
        elif wire_type == 5:
            i += 4
        else:
            raise ValueError("unsupported wire type")
        if i > len(buf):
            raise ValueError("truncated")
    return out


def expected_envelopes(root):
    con = duckdb.connect()
    rows = con.sql(f"SELECT topic, topic_partition, msg_offset, value FROM '{Path(root) / 'wire_messages.parquet'}'").fetchall()
    out = {}
    for topic, part, off, value in rows:
        if value is None:
            continue
        try:
            f = parse_fields(value)
            msg_type = f.get(1, 0)
            if msg_type >= 1 << 31:
                msg_type -= 1 << 32
            if msg_type != DATA_MESSAGE or 6 not in f:
                continue
            out[(topic, part, off)] = (msg_type, f.get(2, 0), f.get(3, b"").decode(), f.get(4, b"").decode(),
                                       f.get(5, b"").decode(), f[6])
        except (ValueError, UnicodeDecodeError):
            continue
    return out


@pytest.mark.parametrize("root", ["sf01", "odd"])
def test_decode_matches_plain_reader(spark, request, root):
    path = request.getfixturevalue(root)
    want = expected_envelopes(path)
    got = {(r.topic, r.topic_partition, r.msg_offset): (r.msg_type, r.sys_type, r.sent_at, r.from_app_id,
                                                        r.msg_name, bytes(r.payload))
           for r in wire.decode_wire_envelopes(spark, path).collect()}
    assert got == want
    assert len(got) > 0


@pytest.mark.parametrize("root", ["sf01", "odd"])
def test_lines_match_plain_reader(spark, request, root):
    path = request.getfixturevalue(root)
    want = {}
    for key, env in expected_envelopes(path).items():
        try:
            f = parse_fields(env[5])
            texts = [f.get(k, b"").decode() if isinstance(f.get(k, b""), bytes) else None for k in range(1, 56)]
        except (ValueError, UnicodeDecodeError):
            continue
        if None in texts:
            continue
        want[key] = "|".join(texts)
    got = {(r.topic, r.topic_partition, r.msg_offset): r.line for r in wire.ingest_wire_messages(spark, path).collect()}
    assert got == want
    assert all(line.count("|") == 54 for line in got.values())


def test_export_round_trips_every_row(spark, sf01):
    values = wire.export_wire_messages(spark, sf01)
    decoded = []
    for r in values.collect():
        env = parse_fields(bytes(r.value))
        assert env[1] == DATA_MESSAGE
        f = parse_fields(env[6])
        assert all(len(v) > 0 for v in f.values())
        decoded.append("|".join(f.get(k, b"").decode() for k in range(1, 56)))
    tel = spark.read.parquet(f"{sf01}/telemetry.parquet")
    want = [r.line for r in tel.select(record_line().alias("line")).collect()]
    assert sorted(decoded) == sorted(want)


def test_nest_unsets_empty_and_types_numbers(spark, sf01):
    nested = wire.nest_telemetry_records(spark, sf01)
    assert nested.columns == ["head", "atp", "balise", "signal", "next_signal", "driver", "run"]
    row = nested.where(F.col("atp.data_time").isNotNull()).first()
    assert row is not None
    assert nested.schema["atp"].dataType["speed"].dataType.typeName() == "integer"
    assert nested.where(F.col("run.weather") == "").count() == 0


def test_export_decodes_with_the_protobuf_runtime(spark, odd):
    from railscope.operators.wire import decode_envelopes, flatten_payloads
    from railscope.schema import TELEMETRY_FIELDS

    values = wire.export_wire_messages(spark, odd).withColumn("topic", F.lit("t")).withColumn(
        "topic_partition", F.lit(0)).withColumn("msg_offset", F.monotonically_increasing_id())
    flat = flatten_payloads(decode_envelopes(values)).select(*TELEMETRY_FIELDS)
    tel = spark.read.parquet(f"{odd}/telemetry.parquet").select(*TELEMETRY_FIELDS)
    assert flat.exceptAll(tel).count() == 0 and tel.exceptAll(flat).count() == 0



def test_wire_telemetry_columns_join_to_lines(spark, sf01):
    from railscope.schema import TELEMETRY_FIELDS

    flat = wire.wire_telemetry(spark, sf01)
    assert flat.columns == ["topic", "topic_partition", "msg_offset", *TELEMETRY_FIELDS]
    lines = wire.wire_lines(spark.read.parquet(f"{sf01}/wire_messages.parquet"))
    joined = flat.select("topic", "topic_partition", "msg_offset", record_line().alias("line"))
    assert joined.exceptAll(lines).count() == 0 and lines.exceptAll(joined).count() == 0
