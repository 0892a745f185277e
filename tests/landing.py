"""Build small landing tables for tests. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

HEADER = "header 1\nheader 2\nheader 3\nheader 4\nheader 5\nheader 6\n"


def plt_line(lat, lon, alt, when: dt.datetime, days=39508.5) -> str:
    return f"{lat},{lon},0,{alt},{days},{when:%Y-%m-%d},{when:%H:%M:%S}"


def plt_text(lines, crlf=False) -> str:
    text = HEADER + "".join(line + "\n" for line in lines)
    return text.replace("\n", "\r\n") if crlf else text


def label_line(start: dt.datetime, end: dt.datetime, mode: str) -> str:
    return f"{start:%Y/%m/%d %H:%M:%S}\t{end:%Y/%m/%d %H:%M:%S}\t{mode}"


def write_landing(root: str, users, ids=(), labels=None, files=(), probes=(), spots=()):
    """``labels``: {user: [line, ...]} (header added); ``files``:
    [(user, name, modified_at, content)]; ``probes``: [(id, user, time)];
    ``spots``: [(id, name, lat, lon, tol)]."""
    os.makedirs(root, exist_ok=True)

    def put(name, schema, rows):
        cols = {f.name: [r[i] for r in rows] for i, f in enumerate(schema)}
        pq.write_table(pa.table(cols, schema=schema), f"{root}/{name}.parquet")

    put("user_dirs", pa.schema([("user_dir", pa.string())]), [(u,) for u in users])
    put("labeled_id_lines", pa.schema([("id_line", pa.string())]), [(i,) for i in ids])
    rows = []
    for user, lines in (labels or {}).items():
        for n, line in enumerate(["Start Time\tEnd Time\tTransportation Mode", *lines], 1):
            rows.append((user, n, line))
    put("label_lines", pa.schema([("user_dir", pa.string()), ("line_no", pa.int64()),
                                  ("line", pa.string())]), rows)
    put("plt_files", pa.schema([("file_path", pa.string()), ("user_dir", pa.string()),
                                ("file_name", pa.string()), ("modified_at", pa.timestamp("us")),
                                ("content", pa.string())]),
        [(f"Data/{u}/Trajectory/{n}", u, n, m, c) for u, n, m, c in files])
    put("time_probes", pa.schema([("probe_id", pa.int64()), ("user_dir", pa.string()),
                                  ("probe_time", pa.timestamp("us"))]), list(probes))
    put("spots", pa.schema([("spot_id", pa.int64()), ("spot_name", pa.string()),
                            ("lat", pa.float64()), ("lon", pa.float64()),
                            ("tol_deg", pa.float64())]), list(spots))
    return root
