"""Binary wire messages: protobuf envelopes carrying flat telemetry payloads.

Envelope fields: 1 message type (int32; 1 data, 2 heartbeat, 3 ack),
2 system type (uint32), 3 timestamp text, 4 sender id, 5 message name,
6 payload bytes.  The payload is a flat message whose field k (1-55) holds
the UTF-8 text of record position k-1, absent when empty.

Spark has no built-in protobuf codec without its connector package, so
decoding runs as Arrow UDFs and encoding as a pandas UDF over message classes
built from descriptors here; the filtering, flattening and joining around them
stay Spark expressions.

The decoders are declared non-deterministic only so that Spark calls them once
per message: it would copy a deterministic call into the filter on its result
and run a second set of Python workers for it.  Filters on other columns are
therefore best put on the messages before they are decoded.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from railscope.schema import TELEMETRY_FIELDS
from railscope.session import ship_package

DATA_MESSAGE = 1
SLICE_ROWS = 500

ENVELOPE_TYPE = T.StructType([
    T.StructField("msg_type", T.IntegerType()),
    T.StructField("sys_type", T.LongType()),
    T.StructField("sent_at", T.StringType()),
    T.StructField("from_app_id", T.StringType()),
    T.StructField("msg_name", T.StringType()),
    T.StructField("payload", T.BinaryType()),
])
ENVELOPE_ARROW = pa.struct([("msg_type", pa.int32()), ("sys_type", pa.int64()), ("sent_at", pa.string()),
                            ("from_app_id", pa.string()), ("msg_name", pa.string()), ("payload", pa.binary())])
TEXTS_ARROW = pa.list_(pa.string())


@lru_cache(maxsize=1)
def message_classes():
    """(Envelope, Record) protobuf classes, built once per Python worker."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    fdp = descriptor_pb2.FileDescriptorProto(name="railscope_wire.proto", package="railscope.wire", syntax="proto2")
    f = descriptor_pb2.FieldDescriptorProto
    env = fdp.message_type.add(name="Envelope")
    for number, name, kind in ((1, "msg_type", f.TYPE_INT32), (2, "sys_type", f.TYPE_UINT32),
                               (3, "timestamp", f.TYPE_BYTES), (4, "from_app_id", f.TYPE_BYTES),
                               (5, "msg_name", f.TYPE_BYTES), (6, "data", f.TYPE_BYTES)):
        env.field.add(name=name, number=number, type=kind, label=f.LABEL_OPTIONAL)
    rec = fdp.message_type.add(name="Record")
    for number, name in enumerate(TELEMETRY_FIELDS, start=1):
        rec.field.add(name=name, number=number, type=f.TYPE_BYTES, label=f.LABEL_OPTIONAL)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    return (message_factory.GetMessageClass(pool.FindMessageTypeByName("railscope.wire.Envelope")),
            message_factory.GetMessageClass(pool.FindMessageTypeByName("railscope.wire.Record")))


def _decode_each(values: pa.Array, decode: Callable, arrow_type: pa.DataType) -> pa.Array:
    """``decode`` applied to each value; only one slice of the batch is held as Python objects at a time."""
    parts = [pa.array([decode(v) for v in values.slice(i, SLICE_ROWS).to_pylist()], arrow_type)
             for i in range(0, len(values), SLICE_ROWS)]
    return pa.concat_arrays(parts) if parts else pa.array([], arrow_type)


def _decode_envelope(value) -> dict | None:
    envelope_cls, _ = message_classes()
    if value is None:
        return None
    m = envelope_cls()
    try:
        m.ParseFromString(bytes(value))
        return {"msg_type": m.msg_type, "sys_type": m.sys_type,
                "sent_at": m.timestamp.decode("utf-8"), "from_app_id": m.from_app_id.decode("utf-8"),
                "msg_name": m.msg_name.decode("utf-8"),
                "payload": m.data if m.HasField("data") else None}
    except Exception:
        return None


@F.arrow_udf(ENVELOPE_TYPE)
def decode_envelope(values: pa.Array) -> pa.Array:
    """Decode envelopes; an undecodable or NULL value gives a NULL struct."""
    return _decode_each(values, _decode_envelope, ENVELOPE_ARROW)


decode_envelope = decode_envelope.asNondeterministic()


def _decode_record(payload) -> list | None:
    _, record_cls = message_classes()
    if payload is None:
        return None
    m = record_cls()
    try:
        m.ParseFromString(bytes(payload))
        return [getattr(m, name).decode("utf-8") for name in TELEMETRY_FIELDS]
    except Exception:
        return None


@F.arrow_udf(T.ArrayType(T.StringType()))
def decode_record(payloads: pa.Array) -> pa.Array:
    """Decode payloads to their 55 texts (absent fields are ''); undecodable gives NULL."""
    return _decode_each(payloads, _decode_record, TEXTS_ARROW)


decode_record = decode_record.asNondeterministic()


def _encode(row) -> bytes:
    envelope_cls, record_cls = message_classes()
    rec = record_cls(**{name: v.encode("utf-8") for name, v in zip(TELEMETRY_FIELDS, row) if v})
    return envelope_cls(msg_type=DATA_MESSAGE, data=rec.SerializeToString()).SerializeToString()


@F.pandas_udf(T.BinaryType())
def encode_record(records: pd.DataFrame) -> pd.Series:
    """Encode rows of the 55 texts as type-1 envelopes around a payload."""
    return pd.Series([_encode(r) for r in records.itertuples(index=False, name=None)], dtype=object)


def _decode_message_record(value) -> list | None:
    env = _decode_envelope(value)
    if env is None or env["msg_type"] != DATA_MESSAGE or env["payload"] is None:
        return None
    return _decode_record(env["payload"])


@F.arrow_udf(T.ArrayType(T.StringType()))
def decode_message_record(values: pa.Array) -> pa.Array:
    """Envelope and payload in one pass: the 55 texts of a data message, or NULL."""
    return _decode_each(values, _decode_message_record, TEXTS_ARROW)


decode_message_record = decode_message_record.asNondeterministic()


def message_records(messages: DataFrame, value_col: str = "value",
                    keep: tuple[str, ...] = ("topic", "topic_partition", "msg_offset")) -> DataFrame:
    """The 55 texts of every decodable data message, decoding each message in one Python pass.

    Equivalent to ``decode_envelopes`` followed by payload decoding, without
    sending the payload bytes back to the JVM in between.
    """
    ship_package(messages.sparkSession)
    texts = messages.select(*keep, decode_message_record(F.col(value_col)).alias("_t"))
    return texts.where(F.col("_t").isNotNull())


def decode_envelopes(messages: DataFrame, value_col: str = "value",
                     keep: tuple[str, ...] = ("topic", "topic_partition", "msg_offset")) -> DataFrame:
    """Decoded data envelopes that carry a payload; NULL, undecodable and other types are dropped."""
    ship_package(messages.sparkSession)
    env = messages.select(*keep, decode_envelope(F.col(value_col)).alias("_e"))
    return (env.where((F.col("_e.msg_type") == DATA_MESSAGE) & F.col("_e.payload").isNotNull())
            .select(*keep, "_e.msg_type", "_e.sys_type", "_e.sent_at", "_e.from_app_id", "_e.msg_name", "_e.payload"))


def flatten_payloads(envelopes: DataFrame, keep: tuple[str, ...] = ("topic", "topic_partition", "msg_offset"),
                     payload_col: str = "payload") -> DataFrame:
    """Payloads to the 55 telemetry columns; payloads that do not decode are dropped."""
    ship_package(envelopes.sparkSession)
    texts = envelopes.select(*keep, decode_record(F.col(payload_col)).alias("_t")).where(F.col("_t").isNotNull())
    return texts.select(*keep, *[F.col("_t")[i].alias(name) for i, name in enumerate(TELEMETRY_FIELDS)])


def payload_lines(envelopes: DataFrame, keep: tuple[str, ...] = ("topic", "topic_partition", "msg_offset"),
                  payload_col: str = "payload") -> DataFrame:
    """Payloads as pipe-joined 55-field record lines; payloads that do not decode are dropped."""
    ship_package(envelopes.sparkSession)
    texts = envelopes.select(*keep, decode_record(F.col(payload_col)).alias("_t")).where(F.col("_t").isNotNull())
    return texts.select(*keep, F.array_join("_t", "|").alias("line"))


def encode_envelopes(telemetry: DataFrame) -> DataFrame:
    """Each telemetry row as one binary data envelope (``value``)."""
    ship_package(telemetry.sparkSession)
    record: Column = F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in TELEMETRY_FIELDS])
    return telemetry.select(encode_record(record).alias("value"))
