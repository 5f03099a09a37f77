"""Live totals per bureau whose state closes: late deliveries, closed periods and restarts."""

import pytest

from railscope.plans.checks import check_sql
from railscope.schema import LINES_SCHEMA
from railscope.streaming.live import CATCH_UP_TRIGGER
from railscope.streaming.windows import live_bureau_windows, start_bureau_windows, window_metrics
from tests.oracle import assert_matches
from tests.rows import line


@pytest.mark.parametrize("root", ["sf01", "odd"])
def test_all_records_found_at_the_start_count(spark, request, root):
    path = request.getfixturevalue(root)
    assert_matches(live_bureau_windows(spark, path), path, check_sql("live_bureau_windows"))


def test_periods_close_and_keep_their_totals(spark, tmp_path):
    base, source = str(tmp_path / "run"), tmp_path / "lines"
    source.mkdir()
    stream = spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", "true").parquet(str(source))

    def deliver(number, *times):
        """Totals and rows of state after one more delivery; every call starts the query anew."""
        if times:
            rows = [("/a", i, line({"data_time": at, "bureau": "京", "balise_bureau": "沪"})) for i, at in enumerate(times)]
            spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.parquet(str(source / f"delivery={number}"))
        query, store = start_bureau_windows(stream, base, 3600, CATCH_UP_TRIGGER)
        query.awaitTermination()
        held = [progress.stateOperators[0].numRowsTotal for progress in query.recentProgress if progress.stateOperators]
        rows = window_metrics(store.read(spark)).where("family = 'atp' and metric = 'data_all'").collect()
        return {row.period: row.value for row in rows}, held[-1] if held else None

    # Out of order within one delivery: nothing is late.
    first, held = deliver(0, "20240305120000", "20240301080000", "20240230000000", "")
    assert first == {p: 1 for at in ("202403051200", "202403010800") for p in (at[:8], at[:10], at)}
    assert held == 6  # the three open periods of both families; the older ones have closed
    assert deliver(1) == (first, None)

    # The day before has not ended an hour and a day ago: its late record counts. That of a closed period is dropped.
    second, _ = deliver(2, "20240304235900", "20240301080000", "20240305120000")
    assert second == first | {"20240304": 1, "2024030423": 1, "202403042359": 1, "20240305": 2, "2024030512": 2, "202403051200": 2}
    # State doesn't grow with the days that pass.
    sizes = [deliver(3 + day, f"202403{10 + day}120000")[1] for day in range(3)]
    assert sizes == [6, 8, 8]  # three periods of both families, and the day before
    last, _ = deliver(9)
    assert last["20240301"] == 1 and last["20240312"] == 1
