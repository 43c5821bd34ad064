"""Small input tables for the tests. All data is synthetic, including the malformed lines."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from touchline.schema import RATINGS_SCHEMA, TABLE_SCHEMAS, VERDICTS_SCHEMA

START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)
EDGE_CASE_LABELS = [
    None,
    "",
    "Average",
    " average",
    "Below_Average",
    "öne çıkan",
    "\U0001f31f",
    "\uffee",
]
EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, -1.0, -0.0, 630.0]
CONSTANT_ATTRIBUTE = 1300

MALFORMED_RATING_LINES = [
    "",
    " ",
    ";".join(RATINGS_SCHEMA.names),
    "1;2;3",
    "1;2;3;4;5;6;7;8;9",
    "1;2;3;4;5;6;7;55,5",
    "1;2;3;4;5;6;7;1e2",
    "1;2;3;4;5;6;7;.5",
    "1;2;3;4;5;6;7;5.",
    "1;2;3;4;5;6;7;nan",
    "1;2;3;4;5;6;7;55\r\r",
    "1;2;3;4;5;6;7;55\u2028",
    "+1;2;3;4;5;6;7;8",
    "1; 2;3;4;5;6;7;8",
    '1;2;"3";4;5;6;7;8',
    "1;2;3;\u0664;5;6;7;8",
    "1;2;3;4;5.0;6;x;8",
    "1;2;3;4;2147483648;6;7;8",
    "9223372036854775808;2;3;4;5;6;7;8",
    "-9223372036854775808;-0;0000000000000000000000003;4;-2147483648;6;7;-0012.50",
    ";NA;N/A;NaN;null;NULL;;",
]
MALFORMED_VERDICT_LINES = [
    "",
    "1;2;3;4",
    "1;2;3;4;a;b",
    "1;2;x;4;average",
    '1;2;3;4;"average"',
]


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Append rows to the input tables in ``data_dir``, writing one new Parquet file per table."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def empty_tables() -> dict[str, list[tuple]]:
    return {name: [] for name in TABLE_SCHEMAS}


def generate_edge_case_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate all tables with nulls, non-finite values, duplicates, ties and inconsistent labels."""
    draw = random.Random(seed)
    ratings, verdicts = _generate_reports(draw, range(150), [7, 20, 103, 1300, 2000])
    file_ratings, file_verdicts = _generate_reports(
        draw, range(500, 590), [7, 20, 103, 1300]
    )
    feed_ratings, feed_verdicts = _generate_reports(draw, range(700, 740), [7, 20, 55])
    return {
        "ratings": ratings,
        "verdicts": verdicts,
        "new_ratings": _generate_reports(draw, range(300, 340), [7, 20, 55, 1300])[0],
        "rating_files": _generate_csv_files(
            draw, RATINGS_SCHEMA.names, file_ratings, MALFORMED_RATING_LINES
        ),
        "verdict_files": _generate_csv_files(
            draw, VERDICTS_SCHEMA.names, file_verdicts, MALFORMED_VERDICT_LINES
        ),
        "rating_feed": _generate_feed(
            draw, feed_ratings + ratings[:150], _revise_rating
        ),
        "verdict_feed": _generate_feed(
            draw, feed_verdicts + verdicts[:60], _revise_verdict
        ),
        "score_log": _generate_score_log(draw),
    }


def _maybe_inject_edge_case(draw, default, edge_cases, probability=0.06):
    return draw.choice(edge_cases) if draw.random() < probability else default


def _generate_reports(draw, report_numbers, attributes):
    ratings, verdicts = [], []
    for report_number in report_numbers:
        player_id = _maybe_inject_edge_case(
            draw, 5_000_000_000 + draw.randrange(70), [-3], 0.25
        )
        ids = (report_number // 3, report_number // 30, draw.randrange(5), player_id)
        key = tuple(_maybe_inject_edge_case(draw, value, [None], 0.04) for value in ids)
        key = _maybe_inject_edge_case(
            draw, key, [(None, None, None, -3), (None, None, None, None)], 0.04
        )
        position_id = _maybe_inject_edge_case(
            draw, 2 + player_id % 3, [None, 1, 1, 11], 0.12
        )
        base_rating = draw.gauss(55, 12)
        for attribute in [*attributes, *([801] if position_id == 1 else [])]:
            if attribute == 2000 and report_number % 70:
                continue
            value = _maybe_inject_edge_case(
                draw, 5.0 * round(draw.gauss(base_rating, 8) / 5), EDGE_CASE_VALUES
            )
            if attribute == CONSTANT_ATTRIBUTE:
                value = _maybe_inject_edge_case(draw, 50.0, EDGE_CASE_VALUES[:4])
            rating = (_maybe_inject_edge_case(draw, attribute, [None], 0.02), value)
            ratings += [
                (*key, position_id, report_number, *rating)
            ] * _maybe_inject_edge_case(draw, 1, [0, 2, 3])
        label = "highlighted" if draw.gauss(base_rating, 6) > 62 else "average"
        for _ in range(_maybe_inject_edge_case(draw, 1, [0, 2, 3], 0.2)):
            raw_label = _maybe_inject_edge_case(
                draw, label, [*EDGE_CASE_LABELS, *["below_average"] * 4], 0.15
            )
            verdicts.append((*key, raw_label))
    ratings.append((9000, 9000, 77, 42, 5, 9000, 7, 60.0))
    verdicts += [(9000, 9000, 77, 42, "average"), (9001, 9001, 78, 43, "Highlighted")]
    return ratings, verdicts


def _generate_csv_files(draw, column_names, rows, malformed_lines):
    def format_value(value):
        null_markers = ["", "NA", "N/A", "NaN", "null", "NULL"]
        return draw.choice(null_markers) if value is None else str(value)

    lines = [";".join(map(format_value, row)) for row in rows]
    for line in malformed_lines:
        lines.insert(draw.randrange(len(lines)), line)
    header = ";".join(column_names)
    contents = [
        "",
        header,
        f"{header}\n{malformed_lines[3]}\n",
        f"{header}\n{lines[0]}",
        "\ufeff" + "\r\n".join([header, *lines[:60]]) + "\r\n",
        "\n".join([header, *lines[60:]]),
        "\n".join(["", *lines[:20]]) + "\r",
        "\n".join([header, *lines[:3]]),
        "\n".join([header, *lines[:3]]),
        *[header + "\n"] * 6,
    ]
    return [
        (file_id, "desk/export.csv", START_TIME, content)
        for file_id, content in enumerate(contents)
    ]


def _revise_rating(draw, row):
    value = _maybe_inject_edge_case(draw, row[7], [35.0, 80.5, *EDGE_CASE_VALUES], 0.3)
    withdrawn = _maybe_inject_edge_case(draw, False, [True, None], 0.15)
    return (
        *row[:4],
        _maybe_inject_edge_case(draw, row[4], [1, 9], 0.1),
        *row[5:7],
        value,
        withdrawn,
    )


def _revise_verdict(draw, row):
    return (
        *row[:4],
        _maybe_inject_edge_case(
            draw, row[4], ["average", "highlighted", *EDGE_CASE_LABELS[:3]], 0.4
        ),
    )


def _generate_feed(draw, rows, revise_row):
    """Generate messages in arrival order, with timestamps at and near the streaming thresholds."""
    messages = []
    for row in rows:
        for _ in range(draw.choice([1, 1, 2, 3])):
            event_time = START_TIME + timedelta(days=3 * ((row[0] or 0) % 15))
            event_time += timedelta(
                hours=draw.choice([0, 2, 72]),
                seconds=_maybe_inject_edge_case(draw, 0, [1], 0.2),
            )
            delay = timedelta(
                hours=_maybe_inject_edge_case(
                    draw, 1, [-3, -900, 168, 168.001, 400], 0.2
                )
            )
            timestamps = (
                _maybe_inject_edge_case(draw, event_time, [None]),
                event_time + delay,
            )
            message = (draw.getrandbits(40), *timestamps, *revise_row(draw, row))
            messages += [message] * _maybe_inject_edge_case(draw, 1, [2, 3], 0.1)
    return sorted(messages, key=lambda message: message[2])


def _generate_score_log(draw):
    rows = []
    for player in range(90):
        label, fold = int(draw.random() < 0.3), player % 4
        probability = min(max(draw.gauss(0.35 + 0.3 * label, 0.2), 0.0), 1.0)
        scores = {
            "fine": probability,
            "Fine": round(probability * 4) / 4,
            "crowded": 1 - probability * 1e-12,
        }
        scores |= {"constant": 0.5, "failed": None} | (
            {} if label else {"one class": probability}
        )
        for model, score in scores.items():
            for _ in range(_maybe_inject_edge_case(draw, 1, [0, 2], 0.15)):
                logged_score = _maybe_inject_edge_case(
                    draw, score, EDGE_CASE_VALUES[:4] + ([0.5, -0.0] if score else [])
                )
                rows.append(
                    (player // 2, 2 + player % 5 // 2, label, model, fold, logged_score)
                )
    return rows
