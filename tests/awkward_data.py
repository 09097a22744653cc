"""Small input tables covering the edge cases the jobs must handle.

All names, readings and malformed CSV lines are synthetic.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gridlark.sources import schemas

NAN, INF = math.nan, math.inf
# Daylight saving time starts on this day in the test session's time zone (02:00 jumps to 03:00).
START_TIME = datetime(2024, 3, 10)


def write_parquet_file(path: Path, dataset: schemas.Dataset, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the dataset's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(dataset.schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(dataset.schema)), path)


def write(data_dir: Path, datasets: list[tuple[schemas.Dataset, list[tuple]]]) -> str:
    """Write one Parquet file per dataset to ``data_dir`` and return the directory path."""
    for dataset, rows in datasets:
        write_parquet_file(data_dir / f"{dataset.name}.parquet", dataset, rows)
    return str(data_dir)


def tables() -> list[tuple[schemas.Dataset, list[tuple]]]:
    """Return all nine input tables as ``(dataset, rows)`` pairs."""
    return [
        (schemas.TRAFFIC_OBSERVATIONS, make_traffic_observations()),
        (schemas.TRAFFIC_NEW_POINTS, NEW_POINTS),
        (schemas.TRAFFIC_CSV_LINES, lines(TRAFFIC_FILES)),
        (schemas.AIR_READINGS, make_air_readings()),
        (schemas.AIR_REVISIONS, make_air_revisions()),
        (schemas.AIR_CSV_LINES, lines(AIR_FILES)),
        (
            schemas.PASSENGERS_LABELLED,
            make_passengers(
                seed=1, count=150, ports=["S", "S", "C", "Q", "s", "", None]
            ),
        ),
        (
            schemas.PASSENGERS_UNLABELLED,
            [row[:1] + row[2:] for row in make_passengers(2, 60, ["S", "X.`y", None])],
        ),
        (schemas.PASSENGER_CSV_LINES, lines(PASSENGER_FILES)),
    ]


def _shuffle_and_assign_ids(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Shuffle the rows and prepend random 64-bit IDs that are unrelated to timestamp order."""
    ids = rng.sample(range(-(2**61), 2**61), len(rows))
    return [(row_id, *row) for row_id, row in zip(ids, rng.sample(rows, len(rows)))]


def make_traffic_observations() -> list[tuple]:
    """Generate observations with about a third of the rows at one camera and invalid values in every column."""
    rng = random.Random(1)

    def make_observation() -> tuple:
        location = (
            (2.45, 0.25)
            if rng.random() < 0.35
            else (round(rng.uniform(-0.3, 1), 2), round(rng.random(), 2))
        )
        timestamp = START_TIME + timedelta(minutes=rng.randrange(2880))
        vehicle = rng.choice(["Car", "Motorcycle", "Bus"])
        density = rng.choice(["Low", "Medium", "High"])
        return (
            timestamp,
            *location,
            vehicle,
            rng.choice([0.0, -3.0, rng.randrange(6000) / 100]),
            density,
        )

    bad_numbers = [None, NAN, INF, -INF]
    bad_strings = [None, "", "car", "Car ", "Ｃａｒ", "x" * 4000]
    rows = [make_observation() for _ in range(300)]
    for col_index, bad_values in enumerate(
        [[None], bad_numbers, bad_numbers, bad_strings, bad_numbers, bad_strings]
    ):
        rows += [
            rows[0][:col_index] + (bad_value,) + rows[0][col_index + 1 :]
            for bad_value in bad_values
        ]
    rows += [
        (None,) * 6,
        rows[1],
        rows[1],
        (START_TIME, 1.0, 1.0, "Truck", 900.0, "Low"),
    ]
    return _shuffle_and_assign_ids(
        rng,
        rows + [(START_TIME + timedelta(hours=2.5), -0.04, 0.75, "Bus", 1.0, "High")],
    )


NEW_POINTS = [
    (1, 0.5, 0.5, 8, 1, 1, 0.4, "Car"),
    (1, 0.5, 0.5, 8, 1, 1, 0.4, "Car"),
    (2, 0.5, 0.5, 8, 1, 1, 0.4, "Tram"),
    (3, 0.5, 0.5, 8, 1, 1, 0.4, None),
    (4, NAN, 0.5, 8, 1, 1, 0.4, "Car"),
    (4, NAN, 0.5, 8, 1, 1, 0.4, "Car"),
    (5, 0.5, 0.5, None, 1, 1, 0.4, "Car"),
    (6, 0.5, 0.5, 8, 1, 1, INF, "Bus"),
    (7, -1e308, 1e308, 99, -1, 7, 5.0, "Bus"),
]


def make_air_readings() -> list[tuple]:
    """Generate series just below and exactly at each length threshold, plus one hot-key location."""
    rng = random.Random(2)

    def make_series(
        x: float | None,
        y: float | None,
        count: int,
        base_pm25: float,
        interval_minutes: int = 60,
    ) -> list[tuple]:
        return [
            (START_TIME + timedelta(minutes=step * interval_minutes // 60 * 60), x, y)
            + (round(base_pm25 + 9 * math.sin(step / 4) + rng.random(), 2),)
            + tuple(
                rng.choice([NAN, INF, None, *[rng.uniform(0, 30)] * 20])
                for _ in range(3)
            )
            for step in range(count)
        ]

    rows = make_series(5.5, 5.0, 260, 50, interval_minutes=15)
    for index, count in enumerate([1, 23, 24, 29, 30, 40, 75]):
        rows += make_series(
            float(index % 3), 5.0 + 4 * (index // 3), count, 20 + 8 * index
        )
    rows += [
        (row[0], rng.choice([0.0, -0.0]), *row[2:])
        for row in make_series(0.0, 0.0, 33, 12)
    ]
    rows += [(*row[:3], 17.3, *row[4:]) for row in make_series(9.0, 1.0, 45, 0)]
    pm25_gaps = {35: None, 70: NAN, 71: INF}
    rows += [
        (*row[:3], pm25_gaps.get(step, row[3]), *row[4:])
        for step, row in enumerate(make_series(9.0, 9.0, 80, 30))
    ]
    rows += (
        make_series(None, 1.0, 2, 20)
        + make_series(NAN, INF, 2, 20)
        + [(None, *rows[0][1:]), rows[300], (None,) * 7]
    )
    return _shuffle_and_assign_ids(
        rng,
        rows
        + [
            (START_TIME, 7.0, 7.0, NAN, None, INF, -INF),
            (START_TIME, 7.0, 7.0, None, 0.0, None, None),
        ],
    )


def make_air_revisions() -> list[tuple]:
    """Generate revisions covering duplicates, a nulled pm25, a moved reading, and emptied and new locations."""
    reading_by_location = {(row[2], row[3]): row for row in make_air_readings()}
    sole_reading = reading_by_location[0.0, 5.0]
    full_window_reading = reading_by_location[2.0, 5.0]
    hot_key_reading = reading_by_location[5.5, 5.0]
    late_ts = START_TIME + timedelta(days=9)
    return [
        (hot_key_reading[0], 3, late_ts, 5.5, 5.0, 99.0, NAN, None, 1.0),
        (sole_reading[0], 1, late_ts, 1.0, 5.0, *sole_reading[4:]),
        (full_window_reading[0], 1, late_ts, 2.0, 5.0, None, *full_window_reading[5:]),
        (1, 1, late_ts, 3.0, 3.0, 10.0, 1.0, 1.0, 1.0),
        (hot_key_reading[0], 2, late_ts, 9.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        (hot_key_reading[0], 3, late_ts, 5.5, 5.0, 99.0, NAN, None, 1.0),
        (1, 2, late_ts, 4.0, 4.0, 10.0, 1.0, 1.0, 1.0),
        (2, 1, None, None, None, None, None, None, None),
    ]


def make_passengers(seed: int, count: int, ports: list[str | None]) -> list[tuple]:
    """Generate passengers with irregular names, a class with only null fares, and titles collinear with sex."""
    rng = random.Random(seed)
    names_by_sex = {
        "male": [
            "Quorn, Mr. Abel",
            ' Vesk, Dr. "Bo" \\ Jr. ',
            "Mr. Nospace",
            f"Ürm, Prof{'e' * seed}. A",
            "NA",
            "",
        ],
        "female": [
            "Quorn, Mrs. Ida",
            "Talv, Mlle. Oda\nsecond line\r\n",
            "Rusk, Mme. Eo",
            "Wyn, Ms. " + "z" * 2500,
        ],
    }

    def make_passenger() -> tuple:
        sex = rng.choice(list(names_by_sex))
        pclass = rng.choice([1, 1, 2, 3, 3, 3, 3, 4])
        age = rng.choice([None, NAN, INF, *[rng.randrange(1, 160) / 2] * 7])
        fare = (
            None
            if pclass == 4
            else rng.choice(
                [None, NAN, 0.0, 8.05, 8.05, 0.1 + 0.2, rng.expovariate(0.02)]
            )
        )
        cabin = rng.choice(
            [None, None, "", " B2", "C23 C25", "c4", "𝔸1", "TU"[seed - 1]]
        )
        survived = int(rng.random() < (0.8 if sex == "female" else 0.2))
        family_counts = rng.choice([0, 0, 1, 4]), rng.choice([0, 0, 2])
        return (
            survived,
            pclass,
            rng.choice(names_by_sex[sex]),
            sex,
            age,
            *family_counts,
            fare,
            cabin,
            rng.choice(ports),
        )

    rows = [make_passenger() for _ in range(count)]
    return [(7, *rows[0]), *_shuffle_and_assign_ids(rng, rows)]


def lines(files: list[list[str | None]], first_file_id: int = 1) -> list[tuple]:
    """Convert file contents to ``(line_id, file_id, line_no, line_text)`` rows."""
    return [
        (file_id * 1000 + line_no, file_id, line_no, text)
        for file_id, file_lines in enumerate(files, first_file_id)
        for line_no, text in enumerate(file_lines, 1)
    ]


TRAFFIC_HEADER = "timestamp,x_coord,y_coord,vehicle_type,speed,traffic_density"
TRAFFIC_FILES = [
    [
        TRAFFIC_HEADER,
        "2024-03-10 02:30:00,2.45,0.25,Car,12.5,High",
        '3/5/2024 7:04," 1e0 ",+.5,"Bus",250.,"Low"',
        "2024-02-30 10:00:00,1,1,Car,1,Low",
        "2024-03-05 24:00:00,1,1,Car,1,Low",
        "2024-03-05T07:04:09,1,1,Car,1,Low",
        "13/5/2024 7:04,1,1,Car,1,Low",
        '2024-03-05 07:04:09,NA,"N/A",null,NaN,""',
        "2024-03-05 07:04:09,1d,1,Car,1,Low",
        "2024-03-05 07:04:09,1,1,Car,Infinity,Low",
        "2024-03-05 07:04:09,1,1,Car,1e999,Low",
        "2024-03-05 07:04:09,1, ,Car,1,Low",
        "",
        None,
        TRAFFIC_HEADER,
    ],
    [
        TRAFFIC_HEADER,
        '2024-03-05 07:04:09,1,1,"Car,1,Low',
        '2024-03-05 07:04:09,1,1,C"ar,1,Low',
        '2024-03-05 07:04:09,1,1,"Car" ,1,Low',
        "2024-03-05 07:04:09,1,1,Car,1",
        "2024-03-05 07:04:09,1,1,Car,1,Low,",
        '2024-03-05 07:04:09,1,1,"' + 'a ""b"", ' * 900 + '",1,Low',
        "02/29/2024 23:59,9.05,9.15,Motorcycle,3,Medium",
        "02/29/2024 23:59,9.05,9.15,Motorcycle,3,Medium",
        " ",
    ],
]
AIR_HEADER = "timestamp,x_coord,y_coord,pm25,temperature,humidity,wind_speed"
AIR_FILES = [
    [AIR_HEADER, "3/10/2024 2:15,1,2,-3,4,500,6", ",,,,,,", "1,2"],
    ['pm25,battery,"x_coord",pm25,Humidity', "1.5,flat,2,oops,wet", "oops,1,2,3,4"],
    [None, "1,2,3"],
    ['pm25,"x_coord', "1,2"],
]
PASSENGER_FILES = [
    [
        "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Fare,Cabin,Embarked",
        '1,0, +3 ," Quorn, Mr. ""Abe"" ",male,22,007,0,7.25,,S',
        "9223372036854775807,1,2147483648,Vesk,female,1,0,0,1,,S",
        "9223372036854775808,1,1,Vesk,female,1,0,0,1,,S",
        "4,1.0,1,Vesk,female,1,0,0,1,,S",
    ],
    ["Name,Booking,PassengerId,Age,", "Talv,1,5,NA,", "Ürm,2,6,30,", "Rusk,3"],
    ["PassengerId,Name"],
    [None, "8,Wyn"],
]
