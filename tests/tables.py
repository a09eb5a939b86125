"""Small test tables. All rows are synthetic, and many are deliberately malformed."""

import shutil
from datetime import datetime, timedelta
from itertools import accumulate
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pointfold.model import to_arrow_vectors
from pointfold.sources.tables import SCHEMAS

# Midnight before the DST transition (02:00 to 03:00) in the test time zone.
MIDNIGHT = datetime(2025, 3, 9)

HEADER = "trip_id,vendor,pickup_ts,passengers,distance,x,y,fare,note"

# Synthetic CSV lines, each covering a different edge case or kind of corruption in an export.
DIRTY_LINES = [
    "1,Plain,2025-03-09 02:30:00,1,1.5,-37.41,43.31,8.5,",
    '2,"Comma, & ""Quote""",2025-04-07 08:30:00,+2,2e0, -37.52 ,+4.322E+01,-6,"a, b"',
    "",
    "3,Short,2025-04-07 08:30:00,1,1.0,-37.4",
    '4,"six,quoted,commas,do,not,count,",,,,',
    "5,Seven,2025-02-30 08:30:00,1.0,.5,-37.,43.1",
    "6,,unknown,two,NaN,,43.2,void,,surplus,fields",
    '7,"",2025-4-7 8:30:00,99999999999,Infinity," ",43.2,1,""',
    '8,Ødvik,2025-04-07,1,1e999,"-37,4",43.2,1,空港 🚕',
    "9, padded ,2025-04-07T08:30:00, 3 ,0x1p3,−37.4,43.2,1d,back\\slash",
    "99999999999999999999,Big,2025-04-07 24:00:00,-0,1,1e999,43.2,1f,#",
    '11,Quoted,2025-04-07 08:30:00,1,1,"-37.17","43.45",1,' + "long " * 3000,
    HEADER,
    "12,Word,2025-04-07 08:30:00,1,1,NaN,-Infinity,1,",
    "#13,Hash,2025-04-07 08:30:00,1,1,-37.6,43.35,1" + "," * 30000,
    "1,Plain,2025-03-09 02:30:00,1,1.5,-37.41,43.31,8.5,",
]


def make_points_df(
    spark: SparkSession, matrix, partitions: int = 3, **columns
) -> DataFrame:
    """Build a points DataFrame from matrix rows, with zero-based IDs and optional extra columns."""
    matrix = np.asarray(matrix, dtype=float)
    table = pa.table(
        {
            "point_id": np.arange(len(matrix)),
            "features": to_arrow_vectors(matrix),
            **columns,
        }
    )
    return spark.createDataFrame(table).repartition(partitions, "point_id")


def make_trip_lines(files: dict[str, list[str]]) -> list[dict]:
    """Convert file lines to ``trip_lines`` rows, in reverse order."""
    rows = []
    for name, lines in files.items():
        offsets = accumulate((len(line.encode()) + 1 for line in lines[:-1]), initial=0)
        for offset, line in zip(offsets, lines, strict=True):
            rows.append({"file_name": name, "byte_pos": offset, "line": line})
    return rows[::-1]


def write_tables(output_dir: Path, sample_dir: str, rows: dict[str, list[dict]]) -> str:
    """Write every table as Parquet with only the given rows, copying the models from the sample data."""
    for name in SCHEMAS:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    shutil.copyfile(f"{sample_dir}/centroids.parquet", output_dir / "centroids.parquet")
    return str(output_dir)


def edge_case_rows() -> dict[str, list[dict]]:
    rng = np.random.default_rng(7)
    valid_lines = [
        f"1,V,,1,1,{-37.7 + x / 2:.5f},{43 + y / 2:.5f},1,"
        for x, y in rng.random((230, 2))
    ]
    files = {
        "b+c 100%.csv": ["0,1,2,3,4,5,6,7,8", *DIRTY_LINES, *valid_lines[:200]],
        "_only_header.csv": [HEADER],
        "B.csv": ["", *valid_lines[200:], "", *DIRTY_LINES[:3]],
    }
    profiles = _edge_case_vectors(rng, 24)
    shift_kinds = ["day", "Day", "day ", None, "night", "é", "z"]
    return {
        "trips": _edge_case_trips(rng),
        "trip_lines": make_trip_lines(files),
        "trip_fixes": _edge_case_fixes(),
        "cab_profiles": [
            {
                "point_id": 900 - 3 * i,
                "features": vector,
                "shift_kind": shift_kinds[i % 7],
            }
            for i, vector in enumerate(profiles)
        ],
        "embeddings": [
            {"vec_id": i, "embedding": vector, "label": None if i % 5 == 0 else i % 3}
            for i, vector in enumerate(_edge_case_vectors(rng, 64))
        ],
        "cab_visits": _edge_case_visits(rng),
        "vector_pairs": _edge_case_pairs(),
    }


def identical_point_rows() -> dict[str, list[dict]]:
    """Return rows for tables in which all points are identical."""
    trip = {
        "x": -37.3,
        "y": 43.1,
        "drop_x": -37.3,
        "drop_y": 43.1,
        "distance": 0.1,
        "fare": 0.7,
    }
    trip |= {
        "passengers": 1,
        "pickup_ts": MIDNIGHT,
        "upload_ts": MIDNIGHT,
        "fleet_id": 1,
        "cab_id": 1,
    }
    return {
        "trips": [{"trip_id": i, **trip} for i in range(7)],
        "trip_lines": make_trip_lines({"one.csv": [HEADER, *DIRTY_LINES[:1] * 7]}),
        "cab_profiles": [{"point_id": i, "features": [0.1] * 24} for i in range(7)],
        "embeddings": [{"vec_id": i, "embedding": [0.1] * 64} for i in range(7)],
        "cab_visits": [
            {"point_id": i, "pickups": [], "dropoffs": []} for i in range(7)
        ],
    }


def _edge_case_trips(rng: np.random.Generator) -> list[dict]:
    trips = []
    for i in range(150):
        x, drop_x = rng.uniform(-37.7, -37.1, 2).round(5).tolist()
        y, drop_y = rng.uniform(43.0, 43.5, 2).round(5).tolist()
        pickup_ts = MIDNIGHT + timedelta(minutes=29 * i)
        trips.append(
            {
                "trip_id": 2 * i,
                "vendor": ["A", "a", "A ", "", None][i % 5],
                "pickup_ts": pickup_ts,
                "upload_ts": pickup_ts
                + timedelta(seconds=[0, 300, 7200, 7201, -1, 900, 90000][i % 7]),
                "passengers": [1, 2, 0, None, 6, -1][i % 6],
                "distance": [round(i * 0.37 % 9, 2), 1.0, nan, i / 8, None, i / 3, inf][
                    i % 7
                ],
                "fare": [i * 0.5, -3.0, None, 7.0 + i % 11, nan, 4.5, 9.0, i / 7][
                    i % 8
                ],
                "fleet_id": None if i % 17 == 0 else i if i < 5 else i % 3,
                "cab_id": None if i % 13 == 0 else i % 9,
                **{"x": x, "y": y, "drop_x": drop_x, "drop_y": drop_y},
            }
        )
    overrides = [
        {"x": None},
        {"y": nan},
        {"x": -inf},
        {"drop_x": inf},
        {"drop_y": None},
        {"x": 0.0, "y": 0.0, "drop_x": 0.0, "drop_y": 0.0},
        {"x": 400.25, "y": -95.5},
        {"pickup_ts": None},
        {"pickup_ts": datetime(2000, 1, 1)},
    ]
    for trip, override in zip(trips[20::3], overrides, strict=False):
        trip.update(override)
    return [*trips, *trips[10:25], *[trips[1]] * 80]


def _edge_case_fixes() -> list[dict]:
    fixes = [
        (1, 2, 5, False, -37.2, 43.45),
        (9, 2, 4, True, None, None),
        (2, 4, 5, False, -37.6, 43.1),
        (8, 4, 5, True, -37.6, 43.1),
        (3, 6, 1, True, None, None),
        (10, 6, 2, False, -37.3, 43.2),
        (4, 8, 1, False, nan, 43.2),
        (5, 1001, 1, False, -37.5, 43.3),
        (6, 1003, 1, True, None, None),
        (7, 40, 1, False, -37.45, 43.28),
        (0, 10, 1, False, 1e9, -1e9),
        (11, 10, 2, False, -37.17, 43.11),
    ]
    timestamps = [MIDNIGHT + timedelta(hours=hour) for hour in range(6)]
    return [
        {
            "fix_id": fix_id,
            "trip_id": trip_id,
            "fix_ts": timestamps[hour],
            "voided": voided,
            "x": x,
            "y": y,
        }
        for fix_id, trip_id, hour, voided, x, y in fixes + fixes[:3]
    ]


def _edge_case_vectors(rng: np.random.Generator, dim: int) -> list:
    valid = (rng.random((45, dim)) ** 2 * 50).round(1).tolist()
    invalid = [[value, *valid[0][1:]] for value in (None, nan, inf)]
    zeros = [[0.0] * dim, [-0.0] * dim]
    return [
        *valid[:3],
        *zeros,
        None,
        [],
        valid[0][1:],
        valid[0] * 3,
        *invalid,
        *invalid,
        *valid,
        *[valid[5]] * 25,
    ]


def _edge_case_visits(rng: np.random.Generator) -> list[dict]:
    valid = [
        [(int(rng.integers(40)), rng.random()) for _ in range(9)] for _ in range(20)
    ]
    zeros = [[], [(4095, 2.0), (0, 0.0), (4095, -2.0)]]
    invalid = [[(4096, 1.0)], [(-1, 1.0)], [(None, 1.0)], [(3, nan)], [(3, None)]]
    vectors = [
        [{"idx": idx, "val": val} for idx, val in pairs]
        for pairs in valid + zeros + invalid
    ] + [None, [None]]
    return [
        {"point_id": i, "pickups": entries, "dropoffs": vectors[i - 2]}
        for i, entries in enumerate(vectors)
    ]


def _edge_case_pairs() -> list[dict]:
    vectors = [None, [], [0.0, 0.0], [3.0, 4.0], [-6.0, -8.0], [9e9, 0.5], [1.0]]
    vectors += [[1.0, None], [nan, 1.0], [inf, 1.0]]
    pairs = [(a, b) for a in vectors for b in vectors]
    return [{"pair_id": i, "a": a, "b": b} for i, (a, b) in enumerate(pairs)]
