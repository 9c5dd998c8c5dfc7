"""Reading downloaded bar files.  All bars are made up for the tests."""

import datetime as dt
import os

from tidemark.sources.bars import read_bar_files

HEAD = ["Date", "Open", "High", "Low", "Close", "Volume"]


def test_names_separators_and_empty_fields(spark, out_dir):
    files = {
        "AB3_1d_2024-01-05_historical_data.csv": (",", [["2024-01-02 00:00:00", "1.5", "", "1", "0.1234567890123456", "7"], ["2024-01-03", "", "", "", "", ""]]),
        "AB3_1h_2024-01-06_historical_data.csv": (";", [["2024-01-02 10:00:00.000001", "1e10", "2", "1", "x", "8"]]),
        "AB3_1w_2024-01-06_historical_data.csv": (";", [["2024-01-02", "1", "2", "1", "1", "8"]]),
    }
    for name, (sep, rows) in files.items():
        with open(os.path.join(out_dir, name), "w", encoding="utf-8") as f:
            f.write("\r\n".join(sep.join(r) for r in [HEAD, *rows]))
    got = read_bar_files(spark, out_dir, {"1d": ",", "1h": ";"}).drop("file_name").orderBy("interval", "bar_time").collect()
    daily, hourly = dt.date(2024, 1, 5), dt.date(2024, 1, 6)
    assert list(map(tuple, got)) == [
        ("AB3", "1d", daily, dt.datetime(2024, 1, 2), 1.5, None, 1.0, 0.1234567890123456, 7),
        ("AB3", "1d", daily, dt.datetime(2024, 1, 3), None, None, None, None, None),
        ("AB3", "1h", hourly, dt.datetime(2024, 1, 2, 10, 0, 0, 1), 1e10, 2.0, 1.0, None, 8),
    ]
