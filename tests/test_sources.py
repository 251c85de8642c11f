from tidewater.plans import text
from tidewater.sources import files, generator


def test_sequence_source(spark):
    rows = generator.sequence(spark, 100, partitions=2).collect()
    assert sorted(r.value for r in rows) == sorted(f"Number:{i}" for i in range(100))


def test_read_lines_keeps_cr_and_paths(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"hello world\r\nhello alpha\nhello java")
    rows = files.read_lines(spark, str(tmp_path)).collect()
    assert sorted(r.value for r in rows) == ["hello alpha", "hello java", "hello world\r"]
    assert all(r.path.endswith("a.txt") for r in rows)


def test_word_count_files_writes_pair_lines(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "word.txt").write_text("hello world\nhello alpha\nhello java")
    out = text.word_count_files(spark, str(src), str(tmp_path / "out"))
    assert sorted(r.value for r in out.collect()) == [
        "(alpha,1)", "(hello,3)", "(java,1)", "(world,1)"]


def test_paced_sequence_stops_at_n(spark, tmp_path):
    import time

    stream = generator.paced_sequence(spark, 12, 20)
    query = (stream.writeStream.format("parquet").option("path", str(tmp_path / "out"))
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(processingTime="1 second").start())
    try:
        deadline = time.time() + 60
        while time.time() < deadline:
            time.sleep(1)
            if sum(p["numInputRows"] for p in query.recentProgress) >= 20:
                break
    finally:
        query.stop()
    got = sorted(r.value for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == sorted(f"Number:{i}" for i in range(12))
