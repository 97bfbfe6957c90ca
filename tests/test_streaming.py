"""Streaming counters over a landing folder built here, with a stop and a resume."""

from __future__ import annotations

import datetime


from tessella.sources.tables import SCHEMAS
from tessella.streaming import counts


def _lines(spark, rows):
    ts = datetime.datetime(2026, 3, 2, 12, 0, 0)
    data = [(i, "f", i, v, ts, ts) for i, v in rows]
    return spark.createDataFrame(data, SCHEMAS["text_lines"])


def test_letter_and_word_streams_resume_without_double_counting(spark, tmp_path):
    landing, ckpt, result = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    words_ckpt, words_result = str(tmp_path / "wckpt"), str(tmp_path / "wout")
    # Made-up lines; line 2 is re-delivered in the second delivery.
    _lines(spark, [(1, "Apple and ant"), (2, "can't stop")]).write.parquet(f"{landing}/b0000")
    counts.start_letter_counts(spark, landing, ckpt, result).awaitTermination()
    counts.start_word_counts(spark, landing, words_ckpt, words_result).awaitTermination()
    first = {r.letter: r.word_count for r in counts.read_letter_counts(spark, result).collect()}
    assert first == {"a": 3, "c": 1, "s": 1}
    _lines(spark, [(2, "can't stop"), (3, "Mr. Umber")]).write.parquet(f"{landing}/b0001")
    counts.start_letter_counts(spark, landing, ckpt, result).awaitTermination()
    counts.start_word_counts(spark, landing, words_ckpt, words_result).awaitTermination()
    second = {r.letter: r.word_count for r in counts.read_letter_counts(spark, result).collect()}
    assert second == {"a": 3, "c": 1, "s": 1, "m": 1, "u": 1}
    words = {r.word: r.word_count for r in counts.read_word_counts(spark, words_result).collect()}
    assert words == {"apple": 1, "and": 1, "ant": 1, "can": 1, "t": 1, "stop": 1, "mr": 1, "umber": 1}


def test_pair_stream_quarantines_rejects(spark, tmp_path):
    landing = str(tmp_path / "in")
    ts = datetime.datetime(2026, 3, 2, 12, 0, 0)
    rows = [(1, "f", 1, "t1\ta b c", ts, ts), (2, "f", 2, "bad line", ts, ts), (1, "f", 1, "t1\ta b c", ts, ts)]
    spark.createDataFrame(rows, SCHEMAS["basket_lines"]).write.parquet(f"{landing}/b0000")
    q1, q2 = counts.start_pair_counts(spark, landing, str(tmp_path / "ckpt"), str(tmp_path / "out"), str(tmp_path / "rej"))
    q1.awaitTermination()
    q2.awaitTermination()
    got = {(r.item_a, r.item_b): r.pair_count for r in counts.read_pair_counts(spark, str(tmp_path / "out")).collect()}
    assert got == {("a", "b"): 1, ("a", "c"): 1, ("b", "c"): 1}
    assert [(r.pair, r.pair_count) for r in counts.read_top_pair(spark, str(tmp_path / "out")).collect()] == [("b c", 1)]
    assert [r.line_id for r in spark.read.parquet(str(tmp_path / "rej")).collect()] == [2]


def test_coin_stream(spark, tmp_path):
    landing = str(tmp_path / "in")
    ts = datetime.datetime(2026, 3, 2, 12, 0, 0)
    rows = [(1, 7, t, t <= 2, ts) for t in range(1, 5)] + [(1, 7, 1, True, ts), (1, 8, 1, None, ts)]
    spark.createDataFrame(rows, SCHEMAS["coin_tosses"]).write.parquet(f"{landing}/b0000")
    counts.start_coin_rates(spark, landing, str(tmp_path / "ckpt"), str(tmp_path / "out")).awaitTermination()
    got = [(r.coin_id, r.n_tosses, r.n_heads, r.rate) for r in counts.read_coin_rates(spark, str(tmp_path / "out")).collect()]
    assert got == [(7, 4, 2, 0.5)]


def test_upsert_log_compaction_keeps_the_table(spark, tmp_path):
    from tessella.streaming.upsert import UpsertLog

    log = UpsertLog(str(tmp_path / "t"), ["k"])
    # Made-up running totals for three keys over three batches; batch 1 is replayed.
    log.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long"), 0)
    log.write_batch(spark.createDataFrame([("a", 2)], "k string, n long"), 1)
    log.write_batch(spark.createDataFrame([("a", 2)], "k string, n long"), 1)
    assert log.compact(spark) == 1
    log.write_batch(spark.createDataFrame([("c", 5), ("b", 3)], "k string, n long"), 2)
    assert sorted(tuple(r) for r in log.read(spark).collect()) == [("a", 2), ("b", 3), ("c", 5)]


def test_upsert_log_adds_up_batches_once(spark, tmp_path):
    from tessella.streaming.upsert import UpsertLog

    log = UpsertLog(str(tmp_path / "t"), ["k"], sums=["n"])
    # Made-up additions; batch 1 is replayed, and one attempt at batch 2 stopped before its record was written.
    log.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], "k string, n long"), 0)
    for _ in range(2):
        log.write_batch(spark.createDataFrame([("a", 2)], "k string, n long"), 1)
    spark.createDataFrame([("b", 7)], "k string, n long").write.parquet(f"{log.path}/batch_id=2/attempt=a0")
    assert sorted(tuple(r) for r in log.read(spark).collect()) == [("a", 3), ("b", 1)]
    assert log.compact(spark) == 1
    log.write_batch(spark.createDataFrame([("b", 7), ("c", 5)], "k string, n long"), 2)
    assert sorted(tuple(r) for r in log.read(spark).collect()) == [("a", 3), ("b", 8), ("c", 5)]


def _state_rows(query):
    return sum(s["numRowsTotal"] for s in query.lastProgress["stateOperators"])


def test_pair_totals_stay_out_of_the_state(spark, tmp_path):
    ts = datetime.datetime(2026, 3, 2, 12, 0, 0)
    # Two made-up lines with 190 pairs.
    rows = [(i, "f", i, "t\t" + " ".join(f"i{j}" for j in range(20)), ts, ts) for i in (1, 2)]
    spark.createDataFrame(rows, SCHEMAS["basket_lines"]).write.parquet(str(tmp_path / "in"))
    pairs, rejects = counts.start_pair_counts(spark, *(str(tmp_path / x) for x in ("in", "ckpt", "out", "rej")))
    pairs.awaitTermination()
    rejects.awaitTermination()
    assert _state_rows(pairs) == 2
    assert {r.pair_count for r in counts.read_pair_counts(spark, str(tmp_path / "out")).collect()} == {2}


def test_coin_state_grows_with_coins_not_tosses(spark, tmp_path):
    landing, ckpt, out = (str(tmp_path / x) for x in ("in", "ckpt", "out"))
    ts = datetime.datetime(2026, 3, 2, 12, 0, 0)
    # Made-up tosses of one coin, numbered over the edge of a block and below zero; the second delivery repeats some.
    for k, numbers in enumerate((range(-2, 60), range(50, 130))):
        rows = [(1, 7, t, t % 3 == 0, ts) for t in numbers]
        spark.createDataFrame(rows, SCHEMAS["coin_tosses"]).write.parquet(f"{landing}/b{k}")
        query = counts.start_coin_rates(spark, landing, ckpt, out)
        query.awaitTermination()
    assert _state_rows(query) == 4
    got = [(r.coin_id, r.n_tosses, r.n_heads) for r in counts.read_coin_rates(spark, out).collect()]
    assert got == [(7, 132, 44)]
