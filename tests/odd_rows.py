"""Awkward rows to add to the sample tables. All of them, the damaged texts too, are made up for the tests."""

import json
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ratingflow.sources.schemas import TABLE_SCHEMAS

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
WIDE = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
BOWL = "\N{STEAMING BOWL}"
EDGE_CASE_IDS = [
    "",
    " padded ",
    "007",
    "#hash",
    'quo"te,comma',
    "line\r\nbreak",
    "back\\",
    WIDE,
    BOWL,
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "a\rb",
    "a\r\nb\n",
    '""',
    "\\",
    '\\"',
    "\ttab ",
    "nul\x00nul",
    "null",
    "\\N",
    BYTE_ORDER_MARK,
    "x" * 30_000,
]
EDGE_CASE_VECTOR_STRINGS = [
    ",".join(["0"] * 10),
    ",".join(["-0.0"] * 10),
    ",".join(["+.5", "1.", "1e-2", "1E+0", "-3"] * 2),
    f"{NO_BREAK_SPACE},\t".join(["0.25"] * 10),
    ",".join(["1"] * 10) + "\n",
    ",".join(["1"] * 10),
    ",".join(["1e39"] * 10),
    "inf,-Infinity,-nan,NAN",
    "1 2,3",
    "0x1p3,1d,1_0",
]
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)


def _make_json_line(**overrides) -> str:
    record = {
        "review_id": "edited",
        "user_id": "u",
        "business_id": "b",
        "date": "2025-01-02 03:04:05",
        "text": "t",
    }
    return json.dumps(record | overrides)


def _make_edge_case_ratings() -> list[dict]:
    stars = [1.0, 2.5, 5.0, inf, -inf, nan, None, 4.0, 3.0, 2.0]
    dates = [
        DST_GAP_TIMESTAMP,
        DST_GAP_TIMESTAMP,
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(2020, 2, 29, 0, 0, 0, 1),
    ]
    pairs = [
        (user, business)
        for user in [*EDGE_CASE_IDS, None]
        for business in [*EDGE_CASE_IDS, None, "unlisted"]
    ]
    return [
        {
            "user_id": user,
            "business_id": business,
            "stars": stars[i % len(stars)],
            "date": dates[i % len(dates)],
        }
        for i, (user, business) in enumerate(pairs)
    ]


def _make_edge_case_rows() -> dict[str, list[dict]]:
    categories = f"{NO_BREAK_SPACE}SeaFOOD\t,,restaurant supplies, restaurant supplies,{BOWL},{BOWL},{WIDE},{WIDE},"
    lines = [
        *(
            _make_json_line(date=date)
            for date in (
                "2025-02-30 00:00:00",
                "2025-1-2 03:04:05",
                "2025-01-02T03:04:05",
                " ",
            )
        ),
        *(
            _make_json_line(review_id=f"stars {stars}", stars=stars)
            for stars in (4, 4.5, 1e2, "4", True, None, [4])
        ),
        *(
            _make_json_line(review_id=f"text {i}", text=text)
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *(
            f" {_make_json_line()}\t\r",
            _make_json_line() + "]",
            _make_json_line() + "," + _make_json_line(),
            '"text"',
            "12",
            " ",
            _make_json_line(user_id=7),
        ),
    ]
    vectors = [
        (EDGE_CASE_IDS[i % len(EDGE_CASE_IDS)], text)
        for i, text in enumerate(EDGE_CASE_VECTOR_STRINGS)
    ]
    embeddings = [
        [0.5] * 128,
        [0.5] * 127 + [None],
        [-inf] + [0.5] * 127,
        [nan],
        [None],
        [],
        None,
        [1e-45, 3e38],
    ]
    request_fields = {
        "logged_at": DST_GAP_TIMESTAMP,
        "instance": "",
        "handler": "/recommend",
    }
    counter_fields = {
        "metric": "http_requests_total",
        "job": "",
        "instance": "odd",
        "handler": "/recommend",
    }
    return {
        "businesses": [
            {
                "business_id": business_id,
                "city": EDGE_CASE_IDS[i % 2 * 5],
                "categories": categories,
                "latitude": (nan, inf, 1.0)[i % 3],
            }
            for i, business_id in enumerate(EDGE_CASE_IDS)
        ],
        "reviews": [
            {
                "review_id": f"odd {i}",
                "text": EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)],
                **row,
            }
            for i, row in enumerate(_make_edge_case_ratings())
        ]
        * 2,
        "rating_files": [
            {
                "row_no": -i,
                "file_name": (
                    "training",
                    "training",
                    "validation",
                    "production",
                    "extra",
                )[i % 7 % 5],
                **row,
            }
            | {"city": EDGE_CASE_IDS[i % len(EDGE_CASE_IDS)]}
            for i, row in enumerate(_make_edge_case_ratings() * 2)
        ],
        "review_lines": [
            {"line_no": 3 * i, "file_name": "", "line": line}
            for i, line in enumerate(lines)
        ],
        "user_vectors": [
            {
                "row_no": i,
                "file_name": "odd",
                "user_id": user_id,
                "user_col": i if i % 3 else None,
                "features": text,
            }
            for i, (user_id, text) in enumerate(vectors)
        ],
        "item_vectors": [
            {"business_id": business_id, "item_col": 2**40, "features": text}
            for business_id, text in vectors[:-1]
        ],
        "review_embeddings": [
            {
                "review_id": EDGE_CASE_IDS[i],
                "user_id": "",
                "business_id": EDGE_CASE_IDS[i],
                "date": EDGE_CASE_TEXTS[i],
                "stars": nan,
                "embedding": v,
            }
            for i, v in enumerate(embeddings)
        ],
        "rec_requests": [
            {
                "request_id": -i,
                "ts": DST_GAP_TIMESTAMP + timedelta(weeks=i % 2 * 3),
                "user_id": EDGE_CASE_IDS[i % 9],
                "k": k,
                "city": "",
            }
            for i, k in enumerate([None, 0, -5, 1, 2**31 - 1] * 4)
        ]
        * 2,
        "request_log": [
            {
                "request_id": -i,
                "ts": DST_GAP_TIMESTAMP + timedelta(hours=i // 2),
                "status": code,
                "duration_s": seconds,
                **request_fields,
            }
            for i, (code, seconds) in enumerate(
                [(99, inf), (600, nan), (100, 0.0), (599, 1.0), (-1, 7.0)]
            )
        ],
        "metric_samples": [
            {
                "ts": DST_GAP_TIMESTAMP + timedelta(seconds=seconds),
                "value": value,
                **counter_fields,
            }
            for seconds, value in [
                (0, 10.0),
                (0.000001, 11.0),
                (15, inf),
                (30, 5.0),
                (59.999999, 5.0),
                (60, 0.0),
            ]
        ],
        "prediction_log": [
            {
                "prediction_id": -i,
                "ts": DST_GAP_TIMESTAMP + timedelta(days=i // 3),
                "prediction": value,
                "stars": 2.0,
            }
            | {"model_version": "", "user_id": "", "business_id": ""}
            for i, value in enumerate(
                [inf, nan, None, -0.0, 0.0, 2.5, 5.0, -1e30, 1.5, 0.0]
            )
        ],
    }


def write_tables_with_edge_cases(source_dir: str, target_dir: Path) -> str:
    """Write each table as a directory of two Parquet files: the sample rows and the edge-case rows."""
    edge_case_rows = _make_edge_case_rows()
    for name in TABLE_SCHEMAS:
        sample = pq.read_table(f"{source_dir}/{name}.parquet")
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        pq.write_table(sample, table_dir / "sample.parquet")
        pq.write_table(
            pa.Table.from_pylist(edge_case_rows.get(name, []), sample.schema),
            table_dir / "odd.parquet",
        )
    return str(target_dir)


def write_empty_tables(source_dir: str, target_dir: Path) -> str:
    """Write every table with its schema and no rows."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet").slice(0, 0),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
