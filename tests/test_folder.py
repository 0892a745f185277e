"""Original folders load like the same data landed as tables."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from landing import label_line, plt_line, plt_text, write_landing
from trailspark.plans.dataset import Dataset
from trailspark.sources.folder import land_folder

T0 = dt.datetime(2008, 3, 1, 8)


def test_folder_equals_landed_tables(spark, scratch_dir):
    # Made-up texts; user 020 has no files.
    track = plt_text([plt_line(39.9, 116.3, i, T0 + dt.timedelta(minutes=i)) for i in range(5)], crlf=True)
    label = label_line(T0, T0 + dt.timedelta(minutes=2), "walk")
    source = Path(scratch_dir) / "source"
    (source / "Data/010/Trajectory").mkdir(parents=True)
    (source / "Data/020").mkdir()
    (source / "labeled_ids.txt").write_bytes(b"010\r\n")
    (source / "Data/010/labels.txt").write_text(f"Start Time\tEnd Time\tTransportation Mode\n{label}\n")
    (source / "Data/010/Trajectory/20080301080000.plt").write_bytes(track.encode())
    land_folder(spark, str(source), f"{scratch_dir}/landed")
    tables = write_landing(f"{scratch_dir}/tables", ["010", "020"], ["010\r"], {"010": [label]},
                           [("010", "20080301080000.plt", T0, track)])
    a, b = Dataset.at(spark, f"{scratch_dir}/landed"), Dataset.at(spark, tables)
    assert sorted(a.users.collect()) == sorted(b.users.collect())
    columns = ["source_file", "line_no", "user_id", "date_time", "altitude", "activity_line_no"]
    got = a.trackpoints.select(columns).collect()
    assert len(got) == 5 and sorted(got, key=str) == sorted(b.trackpoints.select(columns).collect(), key=str)
