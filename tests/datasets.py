"""Small test datasets. All rows, including the malformed ones, are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cowatch.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

NAN = float("nan")
MAX_ID = 10**18 - 1
DAY = date(2023, 5, 17)
# 15 minutes before daylight saving time starts in New York.
START = datetime(2024, 3, 10, 1, 45)


def arrow_table(table: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, using the schema of the given input table."""
    fields = [field.split() for field in SCHEMAS[table].split(", ")]
    schema = pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_table(path: Path, table: str, rows: list[tuple]) -> str:
    """Write tuples as one Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table, rows), path)
    return str(path)


def write_dataset(
    output_dir: Path, base: Path | None = None, **tables: list[tuple]
) -> str:
    """Write a dataset of the given rows, combined with the ``base`` dataset if provided."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        table = arrow_table(name, tables.get(name, []))
        if base is not None:
            base_table = pq.read_table(base / f"{name}.parquet").cast(table.schema)
            table = pa.concat_tables([table, base_table])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def event(
    event_id, user_id, movie_id, minute=0.0, kind="rate", rating=4.0, delay_hours=0.0
):
    """Build a feed row with an event time ``minute`` minutes after ``START``."""
    rated_at = START + timedelta(minutes=minute)
    received_at = rated_at + timedelta(hours=delay_hours)
    return (event_id, user_id, movie_id, kind, rating, rated_at, received_at)


def archive_rows(file_name: str, lines: list[str]) -> list[tuple]:
    """Build the rows of an archived file, reversed to check that row order doesn't matter."""
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, 1)][::-1]


def fuzz_lines(templates: list[str], count: int = 400) -> list[str]:
    """Generate lines from templates, randomly inserting, replacing or deleting a few characters."""
    rng = random.Random(11)
    lines = []
    for _ in range(count):
        line = rng.choice(templates).format(*(rng.randrange(1, 30) for _ in range(3)))
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(line) + 1)
            noise = rng.choice(["", *' \t,:.05-+e;"\x00\x0b\x85\u2028\uff15'])
            line = line[:position] + noise + line[position + rng.randrange(2) :]
        lines.append(line)
    return lines


def make_overlapping_events_and_requests(
    count: int = 150,
) -> tuple[list[tuple], list[tuple]]:
    """Generate events and requests for one user, with many identical timestamps."""
    rng = random.Random(12)

    def sample_minute() -> float:
        minute_offset = rng.choice([-106, 0, 14, 31]) + rng.randrange(6) / 4
        return rng.randrange(3) * 24 * 60 + minute_offset

    movies = [MAX_ID, MAX_ID - 1, -1, 3]
    events = [
        event(10**9 + i, MAX_ID - 2, rng.choice(movies), sample_minute())
        for i in range(count)
    ]
    request_times = (START + timedelta(minutes=sample_minute()) for _ in range(count))
    return events, [
        (10**9 + i, MAX_ID - 2, 2, ts) for i, ts in enumerate(request_times)
    ]


_BUSY_EVENTS, _BUSY_REQUESTS = make_overlapping_events_and_requests()
_MICROSECOND_IN_MINUTES = 1 / 60e6
_EDGE_CASE_RATINGS = [
    (None, None, None, None),
    (None, None, None, None),
    (MAX_ID, None, 3.0, DAY),
    (None, MAX_ID, 3.0, DAY),
    (MAX_ID, MAX_ID, NAN, DAY),
    (MAX_ID, MAX_ID, float("inf"), DAY),
    (MAX_ID, MAX_ID, 0.99, None),
    # A disconnected component of very large IDs, with duplicate, updated and undated ratings.
    (MAX_ID, MAX_ID, 5.0, DAY),
    (MAX_ID, MAX_ID, 5.0, DAY),
    (MAX_ID, MAX_ID, 1.0, DAY + timedelta(2)),
    (MAX_ID, MAX_ID - 1, 4.25, DAY + timedelta(1)),
    (MAX_ID, MAX_ID - 1, 2.0, DAY + timedelta(3)),
    (MAX_ID, MAX_ID - 2, 3.0, None),
    (MAX_ID - 1, MAX_ID - 1, 1.5, DAY),
    (MAX_ID - 2, MAX_ID - 2, 4.0, None),
    (MAX_ID - 2, 0, 4.0, None),
    (-7, -1, 2.0, DAY),
    (-7, 0, 2.0, DAY),
    (0, -1, 5.0, DAY),
    # A movie that is absent from the matrix, and one that co-occurs only with itself.
    (MAX_ID - 3, MAX_ID - 3, 3.0, DAY),
    (MAX_ID - 4, MAX_ID - 4, 3.0, DAY),
    (MAX_ID - 4, MAX_ID - 4, 3.0, DAY),
    # Three accounts with the same long history, and a near-duplicate missing two of the movies.
    *(
        (MAX_ID - 10 - u, 10**10 + m, 1.0 + (u + m) % 3, DAY)
        for u in range(3)
        for m in range(22)
    ),
    *((MAX_ID - 13, 10**10 + m, 3.0, DAY) for m in range(20)),
    # A heavily duplicated row.
    *[(MAX_ID - 14, 10**10, 2.5, DAY)] * 1500,
]
_EDGE_CASE_FEED = [
    # Gaps of exactly 30 minutes and one microsecond longer, and a late event that bridges a gap.
    event(MAX_ID, MAX_ID - 1, MAX_ID, 0),
    event(MAX_ID, MAX_ID - 1, MAX_ID, 0),
    event(MAX_ID - 1, MAX_ID - 1, MAX_ID, 30, rating=2.0),
    event(MAX_ID - 2, MAX_ID - 1, 5, 60 + _MICROSECOND_IN_MINUTES),
    event(MAX_ID - 3, MAX_ID - 1, 6, 110),
    event(MAX_ID - 4, MAX_ID - 1, 7, 85, delay_hours=24),
    event(MAX_ID - 5, MAX_ID - 1, MAX_ID - 2, 24 * 60, delay_hours=24.001),
    # Removals that tie with a rating's timestamp, match no rating, or arrive before their rating.
    event(MAX_ID - 7, MAX_ID, MAX_ID, 5),
    event(MAX_ID - 6, MAX_ID, MAX_ID, 5, "remove", None),
    event(MAX_ID - 8, MAX_ID, 12345, 5, "remove", 9.0),
    event(MAX_ID - 9, 0, 0, 9, "remove", None, delay_hours=-1500),
    event(MAX_ID - 10, 0, 0, 8, delay_hours=100),
    event(MAX_ID - 11, 0, 1, kind="RATE"),
    event(MAX_ID - 12, 0, 1, kind="rate "),
    event(MAX_ID - 13, 0, 1, kind=None),
    event(MAX_ID - 14, 0, 1, rating=NAN),
    event(MAX_ID - 15, 0, 1, rating=None),
    event(MAX_ID - 16, None, 1),
    event(MAX_ID - 17, 0, None, kind="skip"),
    (MAX_ID - 18, 0, 1, "rate", 4.0, None, START),
]
_EDGE_CASE_TITLES = [
    f"{MAX_ID},First title",
    f" {MAX_ID} ,\tSecond: a, b \t",
    f"{MAX_ID},",
    f"{MAX_ID - 1},, starts with a comma",
    f"{MAX_ID - 2},null",
    "900001,Tab\tinside:1.5",
    "900002,\U0001f3ac astral",
    "900003,～ wide",
    "900004,line separator ",
    "900005,～ wide",
    f"{MAX_ID}0,Nineteen digits",
    "900006",
    " \t",
    *fuzz_lines(["{},A title", "{},B, c: {}"]),
]

EDGE_CASE_ROWS = {
    "ratings": _EDGE_CASE_RATINGS,
    "rating_feed": _EDGE_CASE_FEED + _BUSY_EVENTS,
    "list_requests": [
        (MAX_ID, MAX_ID - 1, None, START),
        (MAX_ID - 1, MAX_ID - 1, 1, START + timedelta(microseconds=1)),
        (MAX_ID - 2, MAX_ID - 1, 2**31 - 1, START - timedelta(hours=23)),
        (MAX_ID - 3, MAX_ID - 1, 0, START),
        (MAX_ID - 4, MAX_ID - 3, 3, START),
        (MAX_ID - 5, None, -1, START),
        *_BUSY_REQUESTS,
    ],
    "closed_accounts": [
        (MAX_ID, None),
        (MAX_ID, DAY),
        (None, None),
        (MAX_ID - 3, DAY),
        (424242424242, DAY),
    ],
    "title_lines": [
        (10**6 + index, line) for index, line in enumerate(_EDGE_CASE_TITLES)
    ][::-1],
    "rating_lines": archive_rows(
        "odd/ratings, 100%.txt",
        [
            f"{MAX_ID},{MAX_ID},5",
            f"{MAX_ID},{MAX_ID},5",
            f"\t{MAX_ID} , 007 ,\t04.50 ,extra,,",
            f"{MAX_ID}0,1,3",
            "1,+2,3",
            "1,2,3.",
            "1,2,.5",
            "1,2,1e0",
            "1,2,5.01",
            "1,2," + "9" * 400,
            "1,2,3 ",
            "١,2,3",
            "1 1,2,3",
            ",,",
            ",",
            " \t ",
            *fuzz_lines(["{},{},3", "{},{},4.5,x"]),
            "",
        ],
    ),
    "rating_blocks": [
        *archive_rows(
            "_odd/a=b.txt",
            ["1,5", f" {MAX_ID} :\t", "2,4", "2,4,", "3", "x:", "4,3", "007:"],
        ),
        *archive_rows(
            "odd/c.txt",
            ["5,5", "8:", "2, 1.0 ,soon", "2,6", "", "3,4,12:", "6,2", "9::"],
        ),
        *archive_rows(
            "odd/garbled.txt", fuzz_lines(["{}:", "{},3", "{},2", "{},4.5,2020-01-01"])
        ),
    ],
    "history_lines": archive_rows(
        "odd/histories.txt",
        [
            f"1\t{MAX_ID}:1,"
            + ",".join(f"90000{m}:3" for m in range(1, 7))
            + f",{MAX_ID - 2}:2",
            f" {MAX_ID} \t 07 : 4.50 , 7:2 ",
            f" {MAX_ID} \t 07 : 4.50 , 7:2 ",
            "2\t" + ",".join(f"{800000 + m % 5}:3" for m in range(4000)),
            "3\t1:3,2:6",
            "3\t1:3,",
            "3\t1:3\t",
            "3\t\t1:3",
            "3\t1:3:4",
            "3\t",
            *fuzz_lines(["{}\t{}:3", "{}\t{}:4.5,{}:1"]),
        ],
    ),
}
