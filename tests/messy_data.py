"""Small input tables covering every kind of data quality issue. All data, including malformed text, is synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

from milkshed.plans.requests import DESCRIPTOR_COLUMNS
from milkshed.schemas import INPUT_SCHEMAS, RAW_COLUMNS
from milkshed.series import ALL_SERIES, MONTHS, QUARTERS, Series
from tests.support import write_input

EDGE_CASE_CODES = ("us", "CA ", "", "É", "𝔸", "～")
STATES = (
    "US",
    "OT",
    "CA",
    "WI",
    "ID",
    *EDGE_CASE_CODES,
    *(f"S{number:02d}" for number in range(24)),
)
EDGE_CASE_NAMES = (
    None,
    "",
    " PADDED ",
    'SAYS "HI", TWICE',
    "TWO\nLINES",
    "CR\rAND\r\nCRLF",
    "BACK\\SLASH\\",
    "#ÅSA",
    '""',
)
EDGE_CASE_PERIODS = (
    None,
    "",
    "Jan",
    "JAN ",
    "JAN,FEB",
    "MARKETING YEAR",
    "WEEK #07",
    "YEAR",
    "JAN",
    *QUARTERS,
)
EDGE_CASE_VALUES = (
    *(
        None,
        "",
        " ",
        "(D)",
        "\t(NA) ",
        "(Z)",
        "(d)",
        "NaN",
        "Infinity",
        "1e999",
        "12f",
        "12d",
        "0x1p3",
        "1_000",
    ),
    *(
        "١٢",
        "12 ",
        "\x0112",
        "1 2",
        ".",
        "-",
        "e5",
        "1e",
        "0",
        "-0",
        "-1,250",
        "+7.",
        ".5",
        "1.875E+03",
    ),
    *(" 1,9,0,5\n", "\v2,000\f", ", 1500", "1200", "2600", "2,600.5", "19,050"),
)
TYPICAL_VALUES = {
    "production": 2_000_000,
    "yield": 2_000,
    "inventory": 1_000,
    "herds": 8,
}
HOT_KEY_ROW_COUNTS = {"production": 30, "yield": 3, "inventory": 2, "herds": 30}
START_TIME = datetime(2025, 3, 8, 2, 30)


def write_messy_inputs(data_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    for series in ALL_SERIES:
        rows = _make_raw_rows(rng, series)
        write_input(data_dir, series.raw_table, rows[::2])
        write_input(data_dir, series.raw_table, rows[1::2], "part-1")
    observations = _make_observations(rng)
    write_input(data_dir, "observations", observations)
    write_input(data_dir, "series_requests", _make_requests(rng, observations))
    write_input(
        data_dir,
        "extract_files",
        [_make_extract_file(rng, file_id) for file_id in range(40)],
    )
    write_input(data_dir, "revisions", _make_revisions(rng))


def write_empty_inputs(data_dir: Path) -> None:
    for name in INPUT_SCHEMAS:
        write_input(data_dir, name, [])


def _make_row(
    rng: random.Random,
    series: Series,
    state: str,
    year: int,
    period: str,
    error_rate: float,
) -> dict:
    scale = 35 if state == "US" and series.name != "yield" else 1
    row = {
        "year": year,
        "freq_desc": series.freq_desc,
        "reference_period_desc": period,
        "state_name": f"STATE {state}",
        "state_alpha": state,
        "state_fips": None if state in ("US", "S00") else f"{STATES.index(state):03d}",
        "short_desc": series.short_desc,
        "unit_desc": series.unit,
        "value": f"{TYPICAL_VALUES[series.name] * scale * rng.choice((0.875, 1, 1, 1.125)):,.0f}",
    }
    edge_cases_by_column = {
        "value": EDGE_CASE_VALUES,
        "state_name": EDGE_CASE_NAMES,
        "state_fips": (None, "", "6"),
        "unit_desc": (None, "", "lb", "KG"),
        "reference_period_desc": EDGE_CASE_PERIODS,
    }
    for column, choices in edge_cases_by_column.items():
        if rng.random() < (4 * error_rate if column == "value" else error_rate):
            row[column] = rng.choice(choices)
    return row


def _get_periods(series: Series) -> tuple[str, ...]:
    return MONTHS if series.is_monthly else ("YEAR",)


def _make_raw_rows(rng: random.Random, series: Series) -> list[dict]:
    rows = []
    for index, state in enumerate(STATES):
        if state == "S01" and series.name == "production":
            continue
        error_rate = 0.05 if index < 12 or not series.is_monthly else 0.004
        for year in (2019, 2020, 2021, 2023):
            for period in _get_periods(series):
                num_rows = rng.choices((0, 1, 2), (error_rate, 1, error_rate))[0]
                rows += [
                    _make_row(rng, series, state, year, period, error_rate)
                    for _ in range(num_rows)
                ]
    # Add one hot (state, year, period) key, plus the minimum and maximum four-digit years.
    rows += [
        _make_row(rng, series, "WI", 2020, _get_periods(series)[0], 0.05)
        for _ in range(HOT_KEY_ROW_COUNTS[series.name])
    ]
    for state, year in (("É", 1000), ("𝔸", 9999)):
        rows.append(_make_row(rng, series, state, year, _get_periods(series)[-1], 0))
    rng.shuffle(rows)
    return rows


def _make_random_row(rng: random.Random, series: Series) -> dict:
    state = rng.choice(STATES)
    year = rng.choice((2021, 2023, 2024))
    return _make_row(
        rng, series, state, year, rng.choice(_get_periods(series)[:4]), 0.06
    )


def _make_observations(rng: random.Random) -> list[dict]:
    rows = []
    for series in ALL_SERIES:
        areas = [
            ("NATIONAL" if state == "US" else "STATE", state, None)
            for state in STATES[:20]
        ]
        areas += [
            ("STATE", "CA", "001"),
            ("NATIONAL", "US", "001"),
            ("COUNTY", "WI", None),
            ("COUNTY", "ID", ""),
        ]
        areas += [
            ("COUNTY", state, f"{code:03d}")
            for state, num_counties in (("WI", 40), ("CA", 3))
            for code in range(num_counties)
        ]
        for level, state, county in areas:
            for year in (2014, 2015, 2017):
                for period in dict.fromkeys(
                    ("YEAR",) if level == "COUNTY" else ("YEAR", *_get_periods(series))
                ):
                    for _ in range(rng.choices((0, 1, 3), (1, 40, 1))[0]):
                        row = {
                            name: getattr(series, name) for name in DESCRIPTOR_COLUMNS
                        }
                        row |= _make_row(rng, series, state, year, period, 0.01)
                        row |= {
                            "source_desc": rng.choices(("SURVEY", "CENSUS"), (80, 1))[
                                0
                            ],
                            "agg_level_desc": level,
                            "county_code": county,
                            "state_fips_code": row["state_fips"],
                            "load_time": rng.choice(
                                (
                                    None,
                                    START_TIME,
                                    START_TIME + timedelta(microseconds=1),
                                )
                            ),
                        }
                        if rng.random() < 0.02:
                            row[rng.choice(DESCRIPTOR_COLUMNS[:-1])] = rng.choice(
                                (None, "OTHER")
                            )
                        rows.append(row)
    return rows


def _make_requests(rng: random.Random, observations: list[dict]) -> list[dict]:
    label_transforms = (
        str,
        str,
        str.lower,
        lambda label: label.replace(" - ", " – "),
        lambda label: label[5:],
        lambda _: "",
    )
    requests = []
    for request_id in range(30):
        observation = rng.choice(observations)
        request = {name: observation[name] or "NONE" for name in DESCRIPTOR_COLUMNS}
        request["class_desc"] = rng.choice(
            (None, observation["class_desc"], observation["class_desc"], "OTHER")
        )
        requests.append(
            request
            | {
                "request_id": request_id,
                "short_desc": rng.choice(label_transforms)(observation["short_desc"]),
            }
        )
    return requests


def _make_extract_file(rng: random.Random, file_id: int) -> dict:
    series = rng.choice(ALL_SERIES)
    header = rng.sample(
        [*RAW_COLUMNS, "state_fips_code", "Value", "VALUE", "year", "Year", "footnote"],
        12,
    )
    buffer = io.StringIO()
    line_terminator = rng.choice(("\n", "\r\n"))
    writer = csv.writer(
        buffer,
        lineterminator=line_terminator,
        quoting=rng.choice((csv.QUOTE_ALL, csv.QUOTE_MINIMAL)),
    )
    writer.writerow(header)
    for _ in range(rng.choice((0, 5, 20, 20))):
        row = _make_random_row(rng, series) | {"footnote": rng.choice(EDGE_CASE_NAMES)}
        row["year"] = rng.choices(
            (row["year"], " 2023", "2023\n", "٢٠٢٣", "20231", ""), (30, 1, 1, 1, 1, 1)
        )[0]
        fields = [row.get(name, rng.choice(EDGE_CASE_VALUES)) for name in header] + [
            "surplus"
        ]
        writer.writerow(fields[: rng.choices((12, 13, 4, 1, 0), (20, 1, 1, 1, 1))[0]])
    body = rng.choices(
        (buffer.getvalue(), buffer.getvalue().removesuffix(line_terminator), "", None),
        (8, 8, 1, 1),
    )[0]
    return {
        "file_id": file_id,
        "series": series.name,
        "agg_level_desc": "STATE",
        "fetched_at": START_TIME,
        "body": body,
    }


def _make_revisions(rng: random.Random) -> list[dict]:
    delays = (
        timedelta(0),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=40),
    )
    revisions = []
    for revision_id in rng.sample(range(1000), 500):
        series = rng.choice(ALL_SERIES)
        hot_key_row = _make_row(rng, series, "CA", 2023, _get_periods(series)[0], 0.05)
        load_time = START_TIME + timedelta(hours=12 * rng.randrange(12))
        revisions.append(
            (hot_key_row if rng.random() < 0.3 else _make_random_row(rng, series))
            | {
                "revision_id": revision_id,
                "series": series.name,
                "load_time": load_time,
            }
            | {"received_at": load_time + rng.choice(delays)}
        )
    return revisions + rng.choices(revisions, k=60)
