"""Runs from CSV files.  All lines are made up."""

import os
import random

import pytest

from floodscope.operators.clean import MissingColumnsError
from floodscope.plans.feed_run import FEED_SCORED_COLUMNS, run_csv_feed
from floodscope.schema import OBSERVATION_REQUIRED
from floodscope.sources.history import read_history, HistoryTarget
from tests.conftest import GOLDEN_ROWS


def write_feed(folder, files, draw):
    """Each file with its own column order, some with an extra column."""
    os.makedirs(folder)
    for number, lines in enumerate(files):
        names = draw.sample([*OBSERVATION_REQUIRED, *["note"] * (number % 2)], 7 + number % 2)
        rows = [dict(zip(OBSERVATION_REQUIRED, line, strict=True), note="x") for line in lines]
        text = "\n".join([",".join(names), *(",".join(row[name] for name in names) for row in rows)])
        (folder / f"feed{number}.csv").write_text(text + "\n")
    return str(folder)


def test_order_and_files_make_no_difference(spark, golden, tmp_path):
    _, centroids = golden
    lines = [*GOLDEN_ROWS, *[GOLDEN_ROWS[0]] * 3, ("2024-01-05 08:00:00", "Nan", " 7.25 ", "1e1", "20", "50", "True")]
    results = []
    for number, files in enumerate((1, 4)):
        draw = random.Random(number)
        draw.shuffle(lines)
        path = write_feed(tmp_path / f"feed{number}", [lines[i::files] for i in range(files)], draw)
        target = HistoryTarget(path=str(tmp_path / f"history{number}"))
        run = run_csv_feed(spark, path, centroids, str(tmp_path / f"out{number}"), target, snapshot={"min_samples": 1, "start": "2024-01-01", "end": "2024-01-07"})
        results.append(sorted(map(tuple, run.scored.collect())))
        assert tuple(run.scored.columns) == FEED_SCORED_COLUMNS
        summary = run.summary.first()
        assert summary["db_status"] == "ok" and summary["rows_inserted"] == read_history(spark, target).count() == 3
        assert os.path.exists(summary["flood_geojson"].removeprefix("file:"))
        assert [r["province"] for r in run.ranking.collect()] == ["Songkhla"]
    assert results[0] == results[1]
    # Six golden lines have every value that scoring needs and a mapped province.
    assert len(results[0]) == 5 + 3 + 1
    assert len({row[0] for row in results[0]}) == len(results[0])
    copies = [row for row in results[0] if row[2] == "Bangkok" and row[3] == 10.0]
    assert len(copies) == 4 and len({(row[10], row[11]) for row in copies}) == 4


def test_missing_files_and_columns(spark, golden, tmp_path):
    _, centroids = golden
    with pytest.raises(FileNotFoundError):
        run_csv_feed(spark, str(tmp_path / "nothing"), centroids)
    (tmp_path / "a.csv").write_text("province,date\nNan,2024-01-01\n")
    with pytest.raises(MissingColumnsError) as error:
        run_csv_feed(spark, str(tmp_path), centroids)
    assert error.value.missing == sorted(set(OBSERVATION_REQUIRED) - {"province", "date"})
