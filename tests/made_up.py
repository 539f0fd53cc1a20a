"""Builders for small test tables. All records, valid or malformed, are synthetic."""

import json
import math
import random
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from clickloom.sources.tables import SCHEMAS

START = datetime(2023, 12, 6)
TRAINING_DAY = datetime(2023, 12, 14)
HOUR = timedelta(hours=1)

EDGE_CASE_TEXTS = (
    "",
    " ",
    "null",
    "NULL",
    "tab\there",
    "tab here",
    "two\nlines",
    "return\r",
    'a "quote" \\',
    "under_score#hash",
    "café",
    "café",
    "�",
    "\U0001f381",
    "trailing ",
    "x" * 3000,
    None,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0)


def make_impression(
    line_id: int, creative="c1", at: datetime = START, **overrides
) -> dict:
    """Build a valid impression with a request ID derived from ``line_id``, then apply ``overrides``."""
    creative_payload = {
        "html": f"<b>{creative}</b>",
        "adSize": "300x250",
        "dayofweek": "all",
        "heading": "Sale",
        "url": "shop",
    }
    defaults = {
        "line_id": line_id,
        "log_hour": truncate_to_hour(at),
        "adrequestid": f"r{line_id}",
        "createdtime": to_epoch_millis(at),
        "tzo": "300",
        "adid": 7529,
        "exconfig": json.dumps(
            {
                "pdata": {
                    "intent": {"AD_SIZE": "300x250"},
                    "LI_NAME": "Reach",
                    "vertical": "food",
                }
            }
        ),
        "dsdata": json.dumps([creative_payload]),
        "dsmetadata_v2": json.dumps(
            {
                "ZIP": {
                    "mainDSrowID": creative,
                    "rowID": "7",
                    "data": {"zipcode": "00501"},
                }
            }
        ),
        "modeltype": "bandit",
        "referer": "https://news.example/",
        "zipcode": "00501",
        "city": "Alton",
        "region": "NO",
        "campaignid": "1",
        "devicename": "Phone",
        "browser": "Fox",
        "os": "Pear",
        "advertiserid": "2",
        "adformatid": "3",
        "contenthash": "abc",
        "zoneid": "4",
    }
    return defaults | overrides


def click(request_id: str | None, at: datetime = START, **overrides) -> dict:
    return {
        "adrequestid": request_id,
        "createdtime": to_epoch_millis(at),
        "adid": 7529,
        "log_hour": truncate_to_hour(at),
    } | overrides


def generate_traffic(
    count: int, start: datetime, hours: int, seed: int = 0
) -> tuple[list[dict], list[dict]]:
    """Generate valid impressions and clicks. CTR depends on device and region; creative 'hot' gets nearly half the rows."""
    rng = random.Random(seed)
    impressions, clicks = [], []
    for line_id in range(count):
        event_time = start + HOUR * hours * line_id / count
        device = rng.choice(["Phone", "Desk", "Slate"])
        region = rng.choice(["NO", "SO", "EA", "WE"])
        overrides = {
            "adid": rng.choice([7529, 7529, 7530, 7530, 8000]),
            "referer": f"https://news.example/{int(rng.paretovariate(0.8))}",
            "browser": rng.choice(["Fox", "Owl"]),
            "tzo": rng.choice(["300", "-60"]),
        }
        creative = rng.choice(["hot", "hot", "hot", "c1", "c2", "c2", 77])
        impressions.append(
            make_impression(
                line_id,
                creative,
                event_time,
                devicename=device,
                region=region,
                **overrides,
            )
        )
        if rng.random() < 1 / (
            1 + math.exp(2.5 - 3.5 * (device == "Desk") - (region == "EA"))
        ):
            delay = timedelta(
                seconds=rng.choice([0, 2, 20, 40, 1800, 3600, 3601, 100_000])
            )
            clicks += [
                click(f"r{line_id}", event_time + delay, adid=overrides["adid"])
            ] * rng.choice([1, 1, 1, 2])
    return impressions, clicks


def generate_edge_case_traffic(
    start: datetime, hours: int
) -> tuple[list[dict], list[dict]]:
    """Extend :func:`generate_traffic` with one record per known data defect and a placeholder ID in a third of the rows."""
    impressions, clicks = generate_traffic(360, start, hours)
    payloads = (
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        "{}",
        "[1]",
        "[null]",
        '{"ZIP": {"mainDSrowID": "cut',
        '{"pdata": {"LI_NAME": "glued"}}{}',
        "{'ZIP': {}}",
        '{"pdata": 5, "ZIP": []}',
        '[{"html": "first"}, 5]',
        '{"html": "bare", "url": null}',
        '{"zip": {"maindsrowid": "case"}}',
        '{"pdata": {"intent": 1, "LI_NAME": true}}',
        '[{"html": "a\\tb\\n", "heading": 5, "url": {"a":[1]}}, {"html": "second"}, {"html": "second"}]',
        '{"ZIP": {"data": "flat", "mainDSrowID": "c1", "extra": [1]}}',
    )
    edge_cases = [
        *(
            {column: text}
            for column in ("exconfig", "dsdata", "dsmetadata_v2")
            for text in payloads
        ),
        *(
            {"referer": text, "city": text, "browser": text, "advertiserid": text}
            for text in EDGE_CASE_TEXTS
        ),
        *(
            {"tzo": tzo}
            for tzo in (None, "", " 60 ", "+0", "-9999", "12345", "1.5", "east", "60\n")
        ),
        *(
            {"createdtime": timestamp}
            for timestamp in (None, 0, -5, 10**12 - 1, 10**12, 10**13 - 1, 10**13)
        ),
        *(
            {"adrequestid": request_id}
            for request_id in (None, None, "", "", "R1", "r1", "r1 ")
        ),
        {"adid": None},
        {"campaignid": "*"},
        {"log_hour": truncate_to_hour(start + HOUR * (hours + 50))},
    ]
    edge_cases += [
        {"adrequestid": "0", "devicename": ["Phone", "Desk"][i % 2]} for i in range(240)
    ]
    for i, overrides in enumerate(edge_cases):
        impressions.append(
            make_impression(
                1000 + i, "hot", start + HOUR * (i * 7 % hours), **overrides
            )
        )
        clicks += [click(f"r{1000 + i}", start + HOUR * (i * 7 % hours))] * (i % 4 == 0)

    for i, creative in enumerate(["never", "always", "", "a/b#c", "null"] * 8):
        impressions.append(
            make_impression(
                2000 + i, creative, start + HOUR * (i % hours), os=f"os{i % 3}"
            )
        )
        clicks += [click(f"r{2000 + i}", start + HOUR * (i % hours))] * (
            creative != "never" and i % 5 in (1, i // 8)
        )

    midpoint = start + HOUR * hours / 2
    clicks += [
        click("0", midpoint + timedelta(minutes=10 * (i // 3))) for i in range(12)
    ]
    clicks += [
        click(None, midpoint),
        click("", midpoint),
        click("orphan", midpoint),
        click("r1", midpoint, adid=None),
    ]
    clicks += [
        click("r2", midpoint, createdtime=None),
        click("r300", start),
        click("r3", midpoint, createdtime=0),
    ]
    return impressions, clicks


def make_line_rows(lines: Iterable[tuple[str, str]], **extra_columns) -> list[dict]:
    """Build one row per ``(path, text)`` pair, numbering the lines within each file."""
    line_counts, rows = Counter(), []
    for path, text in lines:
        line_counts[path] += 1
        rows.append(
            {
                "file_path": path,
                "line_no": line_counts[path],
                "line_text": text,
                **extra_columns,
            }
        )
    return rows


def make_model_lines(
    creative: str, run_id: str, written_at: datetime, weights: dict, *extra_lines: str
) -> list[dict]:
    texts = [
        *(f"cr_{creative}#{token}\t{coeff}" for token, coeff in weights.items()),
        *extra_lines,
    ]
    path = f"models/lr_cr_{creative}_{run_id}.txt"
    return make_line_rows(
        ((path, text) for text in texts), run_id=run_id, written_at=written_at
    )


def make_vocabulary_lines(run_id: str, written_at: datetime, *texts: str) -> list[dict]:
    path = f"models/tokens_{run_id}/chunk-0.txt"
    return make_line_rows(
        ((path, text) for text in texts), run_id=run_id, written_at=written_at
    )


def make_edge_case_run_files() -> tuple[list[dict], list[dict]]:
    """Build model and vocabulary rows for three runs with non-chronological IDs, ties, extreme weights and malformed lines."""
    rng = random.Random(1)
    known_tokens = "dev_Desk,dev_Phone,reg_EA,reg_NO,adid_7529,br_Fox,city_tab\there,ref_null,cat_old".split(
        ","
    )

    def generate_weights(**overrides) -> dict:
        return {
            token: round(rng.gauss(0, 1), 3)
            for token in ["bias", *rng.sample(known_tokens, 7)]
        } | overrides

    first_time = START - 24 * HOUR
    second_time = START + 20 * HOUR
    third_time = START + 40 * HOUR
    malformed_lines = (
        "",
        "cr_hot#br_Owl 0.5",
        "cr_hot#os_Pear\tnan",
        "cr_hot#os_Pear\t",
        "cr_hot#day_4\t1e999",
        "cr_#bias\t1",
        "cr_hot#\t1",
        "rest\t2",
    )
    edge_case_lines = (
        "cr_hot#br_Fox\t9",
        "cr_hot#br_Fox\t-2.5E-1",
        "cr_hot#zid_4\t0",
        "cr_hot#plain\t+.5",
    )
    models = [
        *make_model_lines("hot", "ZZ", first_time, generate_weights()),
        *make_model_lines("hot", "MM", second_time, generate_weights()),
        *make_model_lines(
            "hot",
            "AA",
            third_time,
            generate_weights(),
            *malformed_lines,
            *edge_case_lines,
        ),
        *make_model_lines(
            "c1", "ZZ", first_time, generate_weights(dev_Desk=800, dev_Slate=-800)
        ),
        *make_model_lines("c1", "AA", third_time, {"dev_Desk": 1.5}),
        *make_model_lines("c2", "MM", second_time, generate_weights()),
        *make_model_lines("c2", "AA", second_time, generate_weights()),
        *make_model_lines("never", "MM", second_time, {"bias": 0}),
        *make_model_lines("always", "MM", second_time, {"bias": 0}),
        *make_model_lines("unseen", "ZZ", first_time, generate_weights()),
        *make_model_lines("unseen", "MM", second_time, generate_weights()),
        *make_model_lines("broken", "XX", first_time, {}, "only debris"),
    ]
    vocab_lines = [f"{2 * index}\t{token}" for index, token in enumerate(known_tokens)]
    invalid_vocab_lines = (
        "0\tdev_Desk",
        "40\tbr_Fox",
        "2\tos_Pear",
        "*\tzid_4",
        "41  zid_4",
        "42\t",
        "",
        "1" * 19 + "\tbig",
    )
    vocabularies = [
        *make_vocabulary_lines("MM", second_time, *vocab_lines[2:]),
        *make_vocabulary_lines(
            "AA", third_time, *vocab_lines, *invalid_vocab_lines, "007\tplain"
        ),
        *make_vocabulary_lines("YY", first_time, "only debris"),
    ]
    return models, vocabularies


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    columns = (field.split() for field in SCHEMAS[table_name].split(","))
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in columns}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet and return its path. Tables not provided are written empty."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def write_files(root: Path, lines: Iterable[tuple[str, str]]) -> None:
    """Append each text as a line to the file at its path under ``root``."""
    for path, text in lines:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        with (root / path).open("a", encoding="utf-8", newline="") as file:
            file.write(text + "\n")
