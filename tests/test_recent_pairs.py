"""The top pair of the last seven days after a stop and a resume, on made-up lines and on a whole table."""

from __future__ import annotations

from datetime import datetime, timedelta

from conftest import duck, rows_of_spark, rows_of_sql

from tessella.sources.tables import SCHEMAS, read_table
from tessella.streaming.recent_pairs import WEEKLY_TOP_PAIR_SQL, RecentPairs, start_recent_top_pair

END = datetime(2026, 3, 20, 10, 30)
WEEK, TICK = timedelta(days=7), timedelta(microseconds=1)


def run(spark, folder, deliveries):
    """The stored pair after each delivery of ``(line_id, value, written_at)`` rows."""
    for i, rows in enumerate(deliveries):
        spark.createDataFrame([(n, "f", n, value, at, END) for n, value, at in rows], SCHEMAS["basket_lines"]).write.parquet(f"{folder}/in/{i}")
        start_recent_top_pair(spark, f"{folder}/in", f"{folder}/checkpoint", f"{folder}/out").awaitTermination()
        yield [tuple(r) for r in RecentPairs(f"{folder}/out").read(spark).collect()]


def test_lines_leave_the_window_to_the_microsecond(spark, tmp_path):
    old = END - WEEK
    # Made-up lines: two "a b" stand right at the start of the final window, one of them outside.
    first = [(1, "t\ta b", old), (2, "t\ta b", old + TICK), (3, "t\ta b", old + 2 * TICK), (4, "t\tc d", old + timedelta(hours=2)), (5, "no tab", old), (6, None, old)]
    late = [(4, "t\tc d", old + timedelta(hours=2)), (7, "t\tc d", old + timedelta(days=1)), (8, "t\tx y x y", old - timedelta(days=1)), (9, "", END)]
    last = [(10, " ", END + timedelta(days=8))]
    assert list(run(spark, tmp_path, [first, late, last])) == [[("a b", 3)], [("c d", 2)], []]


def test_nothing_to_pair(spark, tmp_path):
    assert list(run(spark, tmp_path, [[(1, "t\tonly", END)], [(1, "t\tonly", END)]])) == [[], []]


def test_whole_table_equals_its_sql(spark, mid_dir, tmp_path):
    source = read_table(spark, mid_dir, "basket_lines")
    for i, span in enumerate(("< date'2026-03-12'", "between date'2026-03-12' and date'2026-03-25'", "> date'2026-03-25'")):
        source.where(f"to_date(ingested_at) {span}").write.parquet(f"{tmp_path}/in/{i}")
        start_recent_top_pair(spark, f"{tmp_path}/in", f"{tmp_path}/checkpoint", f"{tmp_path}/out", files_per_batch=3).awaitTermination()
    assert rows_of_spark(RecentPairs(f"{tmp_path}/out").read(spark)) == rows_of_sql(duck(mid_dir), WEEKLY_TOP_PAIR_SQL)
