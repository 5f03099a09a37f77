"""Raw text sources: nested log folders in batch and as a stream, dictionaries from files."""

from pyspark.sql import functions as F

from railscope.operators.dictionary import read_dictionary
from railscope.plans.ingest import ingest_lines, ingest_log_folder
from railscope.sources.text import LINE_ORDER, read_ordered_lines
from railscope.streaming.live import CATCH_UP_TRIGGER, start_landing
from railscope.streaming.sources import stream_log_files


def _write_logs(spark, sf01, root):
    """Spread the landed lines over nested folders of text files, one file per source path."""
    lines = spark.read.parquet(f"{sf01}/log_lines.parquet").orderBy("path", "line_no").collect()
    files = {}
    for r in lines:
        files.setdefault(r.path, []).append(r.line)
    for i, (path, texts) in enumerate(sorted(files.items())):
        target = root / f"day={i % 3}" / f"part-{i}.log"
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_text("\n".join(texts) + "\n", encoding="utf-8", newline="")
    return spark.read.parquet(f"{sf01}/log_lines.parquet")


def test_ingest_nested_folders_matches_table_ingest(spark, sf01, tmp_path):
    table = _write_logs(spark, sf01, tmp_path / "logs")
    from_files = ingest_log_folder(spark, str(tmp_path / "logs"), str(tmp_path / "out_files"))
    from_table = spark.read.parquet(ingest_lines(table, str(tmp_path / "out_table")))
    assert from_files.count() > 0
    assert from_files.exceptAll(from_table).count() == 0 and from_table.exceptAll(from_files).count() == 0


def test_stream_of_log_files_lands_non_blank_lines(spark, sf01, tmp_path):
    table = _write_logs(spark, sf01, tmp_path / "logs")
    stream = stream_log_files(spark, str(tmp_path / "logs" / "*"), max_files_per_trigger=2)
    q = start_landing(stream, str(tmp_path / "landed"), str(tmp_path / "ckpt"), CATCH_UP_TRIGGER, columns=("path", "line"))
    q.awaitTermination()
    landed = spark.read.parquet(str(tmp_path / "landed"))
    want = table.where(F.col("line").rlike("[^ \t\r\n]"))
    assert landed.count() == want.count()
    assert landed.select("line").exceptAll(want.select("line")).count() == 0


def test_dictionary_from_files_keeps_the_last_line(spark, tmp_path):
    d = tmp_path / "dict"
    d.mkdir()
    (d / "a.txt").write_text("k|first\nk|second\nj|1\nsolo\n", encoding="utf-8")
    got = {r.key: r.value for r in read_dictionary(read_ordered_lines(spark, str(d)), "|", LINE_ORDER).collect()}
    assert got == {"k": "second", "j": "1"}


def test_stream_publication_to_a_text_folder(spark, sf01, tmp_path):
    from railscope.sinks.topics import publish_stream
    from railscope.streaming.sources import stream_lines_table

    lines = stream_lines_table(spark, sf01)
    q = publish_stream(lines, "line", str(tmp_path / "ckpt"), "text", str(tmp_path / "out"), trigger=CATCH_UP_TRIGGER)
    q.awaitTermination()
    published = spark.read.text(str(tmp_path / "out"))
    assert published.count() == spark.read.parquet(f"{sf01}/log_lines.parquet").count()


class TopicReader:
    """Stands in for a session whose Kafka connector isn't installed, and keeps what it is asked for."""

    def __init__(self, messages):
        self.readStream, self.messages, self.asked = self, messages, {}

    def format(self, name):
        self.asked["format"] = name
        return self

    def options(self, **options):
        self.asked |= options
        return self

    def load(self):
        return self.messages


def test_topics_are_read_from_the_start_unless_told_otherwise(spark):
    from railscope.streaming.sources import read_stream

    messages = spark.createDataFrame([(b"k", "a|é".encode()), (None, None)], "key binary, value binary")
    topic = TopicReader(messages)
    assert [row.line for row in read_stream(topic, "kafka", {"subscribe": "atp"}).collect()] == ["a|é", None]
    assert topic.asked == {"format": "kafka", "subscribe": "atp", "startingOffsets": "earliest"}
    read_stream(topic, "kafka", {"subscribe": "atp", "startingOffsets": "latest", "maxOffsetsPerTrigger": "5"})
    assert topic.asked["startingOffsets"] == "latest" and topic.asked["maxOffsetsPerTrigger"] == "5"
    plain = TopicReader(messages)
    read_stream(plain, "rate")
    assert plain.asked == {"format": "rate"}
