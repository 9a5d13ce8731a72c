"""Small source tables made up mostly of edge cases.

All data is synthetic, including the deliberately malformed documents and run keys.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Covers a year boundary, a leap day, and an hour in New York's daylight saving gap.
HOURS = ["2023123123", "2024022923", "2024030802", "2024031001", "2024031002"]
LATER_HOUR = "2024031005"

CODES = ["aaaaaaaaaa", "AAAAAAAAAA", "bbbbbbbbbb"] * 4
CODES += [None, "", "null", " aaaaaaaaaa", "aaaaaaaaaa\n", "é", "é", "￮", "\U0001f600"]
EDGE_CASE_METRICS = [None, None, 0.0, -0.0, -999.0, 1.0, 100.0, 100.01, 5e6]
NON_FINITE = [math.nan, math.inf, -math.inf]

PAYLOADS = [
    '{"1": 1.25, "2": -3, "01": 4e1}',
    '{"1": 7, "1": 8.5}',
    '{"1": "seven", "\\u0031": 2}',
    '{"a\\"}": 5431e-2, "A": 1, " a": 2, "é": 3, "é": 4}',
    ' {\n\t"2" : 9.75 }\r\n',
    '{"": 3}',
    "{}",
] * 3 + [
    None,
    "",
    '{"1": 4',
    '{"1": 4}{"1": 5}',
    '{"1": 4}]',
    '{"1": 4,}',
    "{'1': 4}",
    '{"1": NaN}',
    '{"1": "4"}',
    '{"1": null}',
    '{"1": 2, "1": true}',
    '{"1": {"2": 3}}',
    '[{"1": 4}]',
    "null",
    "12",
]

RUN_KEYS = [None, "2024031002", "0001010100", "9999123123", "2024022900", "2023022900"]
RUN_KEYS += ["0000010100", "2024030124", "202403010", "2024030100\n", " 2024030100", ""]
RUN_KEYS += ["../2024030", "٢٠٢٤٠٣٠١٠٠", "+024030100"]

METRIC_TEXTS = [None, "1.5", " -2 ", "007", "", "NaN", "1,5", "2.5d", "1e3"]
METRIC_TEXTS += ["3.", ".5", "4\n", "\t4"]

_COLUMN_TYPES = {
    "id": "int64",
    "code": "string",
    "metric": "float64",
    "partition_time": "string",
}


def _generate_star_table(
    rng: random.Random,
    hours,
    rows_per_hour: int,
    num_keys: int,
    num_codes: int,
    num_metrics: int,
):
    """Generate ``rows_per_hour`` rows per hour plus exact duplicates, with repeating ids."""

    def random_metric(metric_number: int) -> float | None:
        if rng.random() < 0.92:
            return round(rng.uniform(30, 70), 2)
        return rng.choice(EDGE_CASE_METRICS + (NON_FINITE if metric_number > 1 else []))

    def make_row(hour: str, index: int) -> dict:
        return {
            "id": index if rng.random() < 0.85 else rng.randrange(rows_per_hour + 2),
            **{
                f"id_{n}": rng.choice([*range(6)] * 4 + [None, 7, -1])
                for n in range(1, num_keys + 1)
            },
            **{f"code{n}": rng.choice(CODES) for n in range(1, num_codes + 1)},
            **{f"metric_{n}": random_metric(n) for n in range(1, num_metrics + 1)},
            "partition_time": hour,
        }

    rows, latest = [], {}
    for hour in hours:
        for index in range(rows_per_hour):
            is_unchanged = not num_keys and index in latest and rng.random() < 0.6
            latest[index] = (
                {**latest[index], "partition_time": hour}
                if is_unchanged
                else make_row(hour, index)
            )
            rows.append(latest[index])
    rows += rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    schema = pa.schema(
        {name: _COLUMN_TYPES[name.rstrip("_0123456789")] for name in rows[0]}
    )
    return pa.Table.from_pylist(rows, schema)


def _generate_reruns(rng: random.Random, facts: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Generate superseded, failed, empty, new-hour and unlogged reruns, plus the rerun log."""
    log = [
        (1, HOURS[1], True),
        (2, HOURS[2], True),
        (3, HOURS[2], True),
        (4, LATER_HOUR, True),
        (5, HOURS[1], True),
        (6, HOURS[4], False),
    ]
    delivered = [
        (1, HOURS[1]),
        (2, HOURS[2]),
        (4, LATER_HOUR),
        (5, HOURS[1]),
        (5, HOURS[0]),
    ]
    rows = []
    for rerun_id, hour in [*delivered, (6, HOURS[4]), (6, HOURS[3])]:
        replayed_rows = [
            r
            for r in facts.to_pylist()
            if r["partition_time"] == hour and rng.random() < 0.8
        ]
        new_rows = _generate_star_table(rng, [hour], 12, 3, 3, 5).to_pylist()
        rows += [{**row, "rerun_id": rerun_id} for row in replayed_rows + new_rows]
    rng.shuffle(rows)
    ids, hours, completed = zip(*log)
    start_times = [datetime(2024, 3, 11)] * len(log)
    column_names = ["rerun_id", "partition_time", "started_at", "completed"]
    return (
        pa.Table.from_pylist(rows, facts.schema.append(pa.field("rerun_id", "int64"))),
        pa.table(dict(zip(column_names, (ids, hours, start_times, completed)))),
    )


def _generate_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp on or just before a half-hour boundary, in the days around a DST change."""
    boundary = datetime(2024, 3, rng.choice([9, 10, 11])) + timedelta(
        minutes=30 * rng.randrange(6)
    )
    return boundary - timedelta(microseconds=rng.choice([0, 1]))


def _documents(rng: random.Random) -> pa.Table:
    delays = [timedelta(hours=hours) for hours in (0, 0, 1, 2, 9, -30)]
    delays.append(timedelta(hours=2, microseconds=1))
    rows = []
    for payload in PAYLOADS * 2:
        document = {"doc_id": rng.randrange(20), "created_at": _generate_timestamp(rng)}
        for _ in range(rng.choice([1, 2, 3])):
            received_at = document["created_at"] + rng.choice(delays)
            rows.append({**document, "received_at": received_at, "payload": payload})
    rows += [{**row, "created_at": None} for row in rng.sample(rows, 8)]
    return pa.Table.from_pylist(sorted(rows, key=lambda row: row["received_at"]))


def _generate_job_runs(rng: random.Random) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {
                "run_id": run_id,
                "job_name": rng.choice(["load", "a/b c", "é"]),
                "logical_date": (
                    _generate_timestamp(rng) if rng.random() < 0.9 else None
                ),
                "start_date": _generate_timestamp(rng) if rng.random() < 0.9 else None,
                "requested_key": key,
            }
            for run_id, key in enumerate(RUN_KEYS * 6)
        ]
    )


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write every source table to ``output_dir`` as Parquet."""
    rng = random.Random(seed)
    facts = _generate_star_table(rng, HOURS, 70, 3, 3, 5)
    reruns, log = _generate_reruns(rng, facts)
    retyped = _generate_star_table(rng, [HOURS[-1], LATER_HOUR], 15, 0, 2, 4)
    metric_strings = [
        METRIC_TEXTS[index % len(METRIC_TEXTS)] for index in range(len(retyped))
    ]
    tables = {
        "fact_table": facts,
        "dimension_1": _generate_star_table(rng, [*HOURS, LATER_HOUR], 7, 0, 2, 3),
        "dimension_2": _generate_star_table(
            rng, [*HOURS[:2], *HOURS[3:], LATER_HOUR], 6, 0, 1, 4
        ),
        "dimension_3": _generate_star_table(rng, [*HOURS[1:], LATER_HOUR], 6, 0, 1, 5),
        "fact_reruns": reruns,
        "rerun_log": log,
        "fact_evolved": _generate_star_table(rng, [HOURS[-1], LATER_HOUR], 30, 3, 2, 6),
        "dimension_2_retyped": retyped.set_column(
            3, "metric_1", pa.array(metric_strings)
        ),
        "order_docs": _documents(rng),
        "job_runs": _generate_job_runs(rng),
        "day_lookup": pa.table(
            {
                "day_name": ["friday", "saturday", "Sunday", "monday"],
                "is_weekday": [True, True, False, False],
                "activity": ["café  Chess\t", "100% map drawing", "rowing", ""],
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
