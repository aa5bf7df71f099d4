"""Small input tables of edge-case rows that satisfy only the guaranteed input constraints.

All names, dates and files are synthetic, and many are deliberately malformed.
Values come from small pools, so key collisions and timestamp ties are far more common than in real data.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rosterlake.sources.inputs import SCHEMAS
from rosterlake.sources.literals import as_schema

PLACEHOLDER_ID = 999_999
IDS = [*range(1, 25), 0, -3, 2**40, *[PLACEHOLDER_ID] * 12]

NAMES = ["Ada", "Bo", "Cyril", "Dara"]
BAD_NAMES = [
    *(None, "", "  ", "\t", "\u00a0", " Ada ", "ADA"),
    *("Zo\u00eb", "Zoe\u0308", 'a|"b",\\\n', "ル" * 900),
]

BIRTH_DATES = ["1-9-1975", "01-09-1975", "29-2-2000", "2-9-1992", "5-9-2022"]
BAD_BIRTH_DATES = [
    None,
    "",
    "31-02-1975",
    "1-9-75",
    "1-9-1975 ",
    "1-9-1975\n",
    "١-9-1975",
    "6-9-2022",
]

HIRE_DATES = [
    "2020-02-29 08:00:00",
    "2017-09-02 23:59:59",
    "2022-03-13 02:30:00",
    "2022-09-05 09:00:00",
]
BAD_HIRE_DATES = [
    None,
    "0000-00-00 00:00:00",
    "2020-01-01",
    "2020-01-01T08:00:00",
    "2020-01-01 25:00:00",
]

RECORD_DATES = [
    *(
        "2015-09-07",
        "2015-09-08",
        "2021-06-29",
        "2021-06-30",
        "2021-12-31",
        "2022-01-01",
    ),
    *(
        "2022-07-31",
        "2022-08-01",
        "2022-08-31",
        "2022-09-01",
        "2022-09-02",
        "2022-09-05",
    ),
]
BAD_RECORD_DATES = [
    None,
    "",
    "2022-9-1",
    "2022-02-30",
    "20220901",
    "2031-01-01",
    "1500-01-01",
]

ARRIVAL_TIMESTAMPS = [
    datetime(2021, 6, 30, 12),
    datetime(2021, 12, 31, 23, 59, 59, 999_999),
    datetime(2022, 1, 1),
    datetime(2022, 1, 1, 6),
    datetime(2022, 3, 13, 2, 30),
    datetime(2022, 8, 1),
    datetime(2022, 8, 15, 6),
    datetime(2022, 9, 1, 0, 0, 0, 1),
]
EXTRACT_DAYS = [date(2022, 8, 31), date(2022, 9, 1), date(2022, 9, 2), date(2022, 9, 5)]
DAYS = [
    *(date(1999, 5, 5), date(2014, 12, 31), date(2015, 1, 1), date(2015, 1, 31)),
    *(date(2020, 2, 29), date(2021, 6, 30), date(2021, 7, 1), date(2022, 8, 31)),
    *(date(2022, 9, 1), date(2022, 9, 5), date(2022, 9, 6)),
]

DEPARTMENTS = [
    (1, "Kilns", "KI", "K1", True),
    (1, "Kilns", "KI", "K1", True),
    (2, "Looms", "LO", "K2", True),
    (2, "Looms", "LO", None, False),
    (3, ' "Docks",\n', "", "K1", False),
    (4, "kilns", None, None, None),
    (None, None, None, None, None),
]
JOB_TITLES = [
    (1, "Runner", 1, "Kilnwork", False),
    (1, "Runner", 1, "Kilnwork", False),
    (2, "Chair", 7, "Kilnwork", True),
    (2, "Chair", 6, "Kilnwork", True),
    (3, "Warden", 0, "kilnwork", None),
    (4, None, None, None, False),
    (5, "Mentor", -1, "Ledgers", False),
    (None, "Helper", 8, "Ledgers", True),
]

DEPARTMENT_HEADER = (
    "department_id,department_name,department_code,cost_center,is_active"
)
JOB_TITLE_HEADER = "job_title_id,job_title,job_level,job_family,is_management"
GOOD_DEPARTMENT_LINES = [
    "1,Kilns,KI,K1,true",
    '"-2","Looms, ""East""", a ,"",FALSE',
    ",,,,",
    '2147483647,"""",x\ry,\\,"True"',
    f"-2147483648,{'😀' * 100},{'c' * 10},{'k' * 20},",
    "000000000007,#,null,NULL,tRuE",
]
BAD_DEPARTMENT_LINES = [
    "1,Kilns,KI,K1",
    "1,Kilns,KI,K1,true,",
    '1,"Kilns,KI,K1,true',
    '1,Ki"lns,KI,K1,true',
    '1,"Kilns"x,KI,K1,true',
    '1, "Kilns",KI,K1,true',
    '1,"Kil\nns",KI,K1,true',
    "2147483648,Kilns,KI,K1,true",
    "+1,Kilns,KI,K1,true",
    " 1,Kilns,KI,K1,true",
    "1.0,Kilns,KI,K1,true",
    "-,Kilns,KI,K1,true",
    "1,Kilns,KI,K1,yes",
    "1,Kilns,KI,K1,true\r",
    f"1,{'n' * 101},KI,K1,true",
    f"1,Kilns,{'c' * 11},K1,true",
    " ",
]


def write_table(path: Path, schema: str, rows: Sequence[Sequence]) -> None:
    """Write rows to a single Parquet file."""
    arrow_schema = to_arrow_schema(as_schema(schema))
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_inputs(data_dir: Path, **tables: Sequence[Sequence]) -> str:
    """Write all input tables to ``data_dir``. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        write_table(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    pick = rng.choice

    def pick_weighted(common: Sequence, rare: Sequence = (None,)):
        return pick(common if rng.random() < 0.88 else rare)

    def make_employee() -> tuple:
        employee_id = pick_weighted(IDS)
        employee_rng = random.Random(employee_id or 0)
        attribute_rng = (
            rng if employee_id == PLACEHOLDER_ID or rng.random() < 0.1 else employee_rng
        )
        return (
            employee_id,
            pick_weighted([attribute_rng.choice(NAMES)], BAD_NAMES),
            pick_weighted([attribute_rng.choice(NAMES)], BAD_NAMES),
            pick_weighted([attribute_rng.choice(BIRTH_DATES)], BAD_BIRTH_DATES),
            pick_weighted([attribute_rng.choice(HIRE_DATES)], BAD_HIRE_DATES),
            pick_weighted(RECORD_DATES, BAD_RECORD_DATES),
        )

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 20
        return rng.sample(rows, len(rows))

    def make_assignment(assignment_id: int) -> tuple:
        salary = pick_weighted(
            range(30_000, 90_000, 2_500), [None, 0, -5, 4_000, 2**40]
        )
        keys = (
            pick(IDS),
            pick_weighted(range(1, 7)),
            pick_weighted(range(1, 7)),
            pick_weighted(IDS, [None, 77]),
        )
        return (assignment_id, *keys, salary, pick(DAYS), pick([*DAYS, *[None] * 4]))

    def make_pay_entry(entry_id: int) -> tuple:
        cents = pick_weighted(
            [-12_345, -50, 0, 5, 45, 149, 12_345], [None, 2**63 - 1, -(2**63)]
        )
        hours = pick_weighted(
            [Decimal("0.00"), Decimal("7.25"), None], [Decimal("-1"), Decimal("744.01")]
        )
        pay_type = pick_weighted(["BONUS", "SHIFT"], [None, "", "shift"])
        keys = (
            pick_weighted(IDS, [None, 77]),
            pick_weighted(range(1, 7)),
            pick_weighted(DAYS),
            pick([0, 0, 0, 1, 2]),
        )
        return (
            entry_id,
            *keys,
            pay_type,
            cents,
            hours,
            pick(BAD_NAMES),
            pick(ARRIVAL_TIMESTAMPS),
        )

    def make_audit_event() -> tuple:
        run = rng.randrange(6)
        start_times = (
            datetime(2022, 3, 13, 1, 30),
            datetime(2022, 5, 31, 23),
            datetime(2022, 7, 31, 23, 30),
        )
        offset = pick([0, 0.0005, 0.12, 1, 1800, 3600, 3600.000001, 3601, 7200])
        event_type = pick_weighted(
            ["MODEL_START", "MODEL_END", "MODEL_END", "ERROR"], ["INIT", "model_end"]
        )
        keys = (
            f"run-{run}",
            event_type,
            pick_weighted(["raw", "raw", "fact"]),
            pick_weighted(["live"], ["test"]),
        )
        metrics = (
            pick_weighted([100, 101, 120, 121, 80], [None, 0, 2**40]),
            pick_weighted([None], [0]),
        )
        event_time = start_times[run % 3] + timedelta(seconds=offset)
        return (
            *keys,
            event_time,
            pick_weighted(["RUNNING", "FAILED"]),
            *metrics,
            start_times[run % 3],
        )

    uploads = [
        (
            "a",
            "departments",
            "\r\n".join(["", DEPARTMENT_HEADER, "", *GOOD_DEPARTMENT_LINES * 2, ""]),
        ),
        *[
            ("a", "departments", f"{DEPARTMENT_HEADER}\n{line}")
            for line in BAD_DEPARTMENT_LINES
        ],
        *[("a", "departments", text) for text in ("", "\n\n", JOB_TITLE_HEADER)],
        ("a", "job_titles", f"{JOB_TITLE_HEADER}\n1,Runner,1,Kilnwork,false\n"),
        ("a", "job_titles", f"{JOB_TITLE_HEADER}\n2,Chair,-7,{'f' * 50},true"),
        ("a", "job_titles", f"{JOB_TITLE_HEADER}\n3,Chair,seven,Kilnwork,true"),
        ("b", "departments", f"{DEPARTMENT_HEADER}\n1,Kilns,KI,K1,true"),
        ("b", "departments", DEPARTMENT_HEADER),
        ("c", "locations", f"{DEPARTMENT_HEADER}\n1,Kilns,KI,K1,true"),
    ]
    source_systems = ["hub", "desk", "Hub", None]
    return {
        "employee_feed": add_duplicates(
            [
                (seq, *make_employee(), pick(source_systems), pick(ARRIVAL_TIMESTAMPS))
                for seq in range(240)
            ]
        ),
        "employee_extracts": [
            (seq, pick(EXTRACT_DAYS), *make_employee()) for seq in range(200)
        ],
        "departments": DEPARTMENTS,
        "job_titles": JOB_TITLES,
        "reference_files": [
            (file_id, *upload) for file_id, upload in enumerate(uploads)
        ],
        "job_assignments": [
            make_assignment(assignment_id) for assignment_id in range(160)
        ],
        "pay_entries": add_duplicates(
            [make_pay_entry(entry_id) for entry_id in range(240)]
        ),
        "audit_events": add_duplicates([make_audit_event() for _ in range(160)]),
    }
