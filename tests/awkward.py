"""Small test tables of edge-case values. All data, including names and addresses, is synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ticketmill.rules import ALLOWED_VALUES, EMBEDDING_SIZE
from ticketmill.schema import (
    CREATED,
    DATE_FIELDS,
    FLAG_FIELDS,
    KEY,
    NUMERIC_FIELDS,
    RESOLVED,
    TICKET_FIELDS,
)

NBSP = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
_MOMENT = pa.timestamp("us")
_VECTOR = pa.list_(pa.float32())


def _history_field_type(field):
    if field in NUMERIC_FIELDS:
        return pa.float64()
    return (
        pa.int64() if field == KEY else _MOMENT if field in DATE_FIELDS else pa.string()
    )


SCHEMAS = {
    "tickets_raw": {"row_no": pa.int64(), "received_at": _MOMENT}
    | dict.fromkeys(TICKET_FIELDS, pa.string()),
    "ticket_csv_records": {
        "record_id": pa.int64(),
        "file_name": pa.string(),
        "record_text": pa.string(),
    },
    "ticket_history": {field: _history_field_type(field) for field in TICKET_FIELDS},
    "kb_cases": {
        "case_id": pa.int64(),
        "issue_description": pa.string(),
        "resolution_notes": pa.string(),
        "embedding": _VECTOR,
    },
    "complaints": {
        "complaint_id": pa.int64(),
        "submitted_at": _MOMENT,
        "complaint_text": pa.string(),
        "embedding": _VECTOR,
    },
    "assistant_replies": {
        "reply_id": pa.int64(),
        "complaint_id": pa.int64(),
        "received_at": _MOMENT,
        "content": pa.string(),
    },
    "prediction_log": {
        "entry_id": pa.int64(),
        "logged_at": _MOMENT,
        "model_name": pa.string(),
        "target": pa.string(),
        "ticket_id": pa.int64(),
        "label": pa.string(),
        "prediction": pa.string(),
    },
    "english_words": {"word": pa.string()},
    "support_keywords": {"word": pa.string()},
    "stop_words": {"word": pa.string()},
}

MISSING_VALUE_CASES = [None, "", "N/A", "nan", "None", " N/A", "none", " ", NBSP + "\t"]
RAW_IDS = [
    "007",
    " 7 ",
    "+7",
    "7.0",
    "7.",
    "0",
    "-7",
    "7.5",
    "7d",
    "1e3",
    "TKT-17",
    "9007199254740993",
    "9007199254740992",
    "9223372036854775807",
    "9223372036854775808",
    "0" * 25 + "12",
    "\N{ARABIC-INDIC DIGIT SEVEN}",
]
RAW_NUMBERS = [
    ".5",
    "5.",
    "+3",
    "-0",
    "1e2",
    "1E-2",
    "1e999",
    "inf",
    "3d",
    "2f",
    "12,5",
    "1_0",
    "0x1F",
    "ten",
    "-40",
    "99999",
    "1 2",
    ".",
    "9" * 400,
]
RAW_DATES = [
    "2024-02-29",
    "2023-02-29",
    "2024-03-10 02:30:00",
    "2024-03-10T02:30:00",
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
    "2024-1-1",
    "31/01/2024",
    "9999-12-31",
    "1677-12-31",
    "1678-01-01",
    "2261-12-31 23:59:59",
    "2262-01-01",
    "2024-01-01 10:00",
    "2024-01-01 10:00:00Z",
    "2024-13-01",
]
RAW_FLAGS = [
    "Yes",
    "no",
    " YES ",
    "y",
    "N",
    "TRUE",
    "false",
    "1",
    "0.0",
    "1.00",
    "t",
    "maybe",
]
NONSTANDARD_CATEGORIES = [
    "med",
    "M",
    "inprogress",
    "mac os",
    "mac  os",
    "on-hold",
    "won't",
    "ÉLEVÉE",
    "win11x",
    "日本abc",
]
EMAIL_ADDRESSES = [
    "relay@desk.example",
    "relay@desk.example",
    "Relay@Desk.Example",
    "a.b+c@x-y.co.test",
    "ann@mail.example",
    "a@b",
    "a@@b.test",
    "a b@c.test",
    "zoë@mail.example",
]
LABELS = [
    "Billing",
    "Billing",
    "Billing",
    "Sign-in",
    "Sign-in",
    "billing",
    "",
    "(none)",
    "Ünusual",
    "😀",
    "～",
    None,
]
WORDS = [
    "my",
    "the",
    "refund",
    "Refund",
    "invoice",
    "login",
    "password",
    "failed",
    "won't",
    "hello",
    "there",
    "a",
    "I",
    "asdfgh",
    "qwrtzp",
    "error_42",
    "2024",
    "café",
    "ÉCRAN",
    "日本語",
    "x²y",
    "'",
    "http://x.example/a?b=1",
    "www.y.test",
    "inhttpside",
    "http",
    "😀",
    "it’s",
    "a,b",
    'say "hi"',
    "back\\slash",
    "${path}",
    "line\nbreak",
    "cr\r\nlf",
    "#tag",
]
DICTIONARY = [
    "my",
    "the",
    "refund",
    "login",
    "failed",
    "won't",
    "hello",
    "there",
    "a",
    "i",
    "Invoice",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    WIDE_SPACE + "\n",
    "12345",
    "!!!",
    "my login failed",
    "MY LOGIN FAILED",
    "refund zzz",
]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -1.0,
    0.5,
    2.0,
    13.5,
    -2.5,
    18.0,
    24.005,
    2.4999999999,
    120.0,
    720.0,
    1e-12,
    99999999.994,
    99999999.995,
    2147483647.4,
    2147483647.5,
    -2147483648.0,
    1e30,
]
REPLIES = [
    None,
    "",
    "Try again.",
    "[1] is the first step",
    ' \n[{"text": "Padded."}]\t',
    '[{"text": "Caf\\u00e9\\n"}, 5]',
    '[{"text": "cut',
    "[]",
    "[5]",
    '[{"text": 5}]',
    '[{"text": null}]',
    '[{"text": ""}]',
    '[{"type": "image"}]',
    '{"text": "object"}',
    '[{"text": "a"}] trailing',
    '[{"text": "a"}]]',
    '[{"text": "a"}],2',
    "[{'text': 'a'}]",
    '["{\\"text\\": \\"in a string\\"}"]',
    '[[{"text": "nested"}]]',
    '[{"Text": "case"}]',
    '[{"text": {"a": 1}}]',
    "No relevant solution found.",
    NBSP + "No relevant solution found.\n",
    '[{"text": "No relevant solution found."}]',
    NBSP + '[{"text": "a"}]',
    '[null, {"text": "second"}]',
]
START_TIME = datetime(2024, 3, 9, 22)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every help desk table to a directory as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table, including skewed keys, ties, nulls and boundary values for every rule."""
    rng = random.Random(seed)
    tables = {
        "tickets_raw": [
            {
                "row_no": row_no,
                "received_at": START_TIME + timedelta(days=rng.randrange(0, 60, 9)),
            }
            | _random_raw_ticket(rng)
            for row_no in rng.sample(range(-50, 2**33), 600)
        ],
        "ticket_csv_records": _random_csv_records(rng),
        "ticket_history": [
            _random_history_ticket(rng, ticket_id)
            for ticket_id in [-3, 0, 2**60, *range(1, 900, 3)]
        ],
        "kb_cases": [
            {
                "case_id": case_id,
                "issue_description": _random_text(rng),
                "resolution_notes": _random_text(rng),
            }
            | {"embedding": _random_vector(rng)}
            for case_id in rng.sample(range(-5, 2**34), 90)
        ],
        "complaints": [
            {
                "complaint_id": complaint_id,
                "submitted_at": _random_timestamp(rng),
                "complaint_text": _random_text(rng),
            }
            | {"embedding": _random_vector(rng)}
            for complaint_id in range(-2, 120)
        ],
        "assistant_replies": [
            {
                "reply_id": reply_id,
                "complaint_id": rng.choice([5, rng.randrange(140), rng.randrange(140)]),
                "received_at": _random_timestamp(rng),
                "content": REPLIES[reply_id % len(REPLIES)],
            }
            for reply_id in range(240)
        ],
        "prediction_log": [
            {
                "entry_id": entry_id,
                "logged_at": _random_timestamp(rng),
                "model_name": rng.choice(["a", "B", "ü"]),
                "target": rng.choice(["category", "priority"]),
                "ticket_id": rng.choice([1, rng.randrange(90)]),
                "label": rng.choice(LABELS),
                "prediction": rng.choice([*LABELS[1:5], "", "never true", None]),
            }
            for entry_id in range(700)
        ],
        "english_words": [{"word": word} for word in DICTIONARY],
        "support_keywords": [
            {"word": word} for word in ["refund", "login", "password", "Invoice"]
        ],
        "stop_words": [{"word": word} for word in ["my", "the", "There", "it's", ""]],
    }
    tables["tickets_raw"] += [
        row | {"row_no": 2**34 + n}
        for n, row in enumerate(tables["tickets_raw"][:20] * 2)
    ]
    tables["complaints"] += tables["complaints"][:6] * 8
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_timestamp(rng):
    return START_TIME + timedelta(
        minutes=30 * rng.randrange(12), microseconds=rng.choice([0, 0, 1, 250_000])
    )


def _random_text(rng):
    if rng.random() < 0.3:
        return rng.choice(EDGE_CASE_TEXTS)
    return rng.choice([" ", " ", NBSP, ". "]).join(
        rng.choices(WORDS, k=rng.choice([1, 3, 6, 6, 9, 400]))
    )


def _random_vector(rng):
    vector = [rng.randint(-2, 2) / 4 for _ in range(3)] + [0.125] * (EMBEDDING_SIZE - 3)
    invalid_vectors = [
        None,
        [],
        vector[:128],
        [*vector, 0.0],
        *[[*vector[1:], x] for x in (None, math.nan, -math.inf)],
    ]
    return rng.choice(invalid_vectors) if rng.random() < 0.2 else vector


def _random_raw_value(rng, field):
    if rng.random() < 0.12:
        return rng.choice(MISSING_VALUE_CASES)
    is_edge_case = rng.random() < 0.3
    if field == KEY:
        return rng.choice(RAW_IDS) if is_edge_case else str(rng.randrange(1, 500))
    if field == "customer_satisfaction_score":
        # Quartiles above the valid range push the lower bound past the upper bound.
        return str(rng.choice([40, 41, 42, 3]) if is_edge_case else 41)
    if field in NUMERIC_FIELDS:
        return (
            rng.choice(RAW_NUMBERS)
            if is_edge_case
            else str(round(rng.expovariate(0.1), rng.choice([0, 3])))
        )
    if field in DATE_FIELDS:
        return (
            rng.choice(RAW_DATES)
            if is_edge_case
            else str(START_TIME + timedelta(hours=rng.randrange(0, 2000, 50)))
        )
    if field in FLAG_FIELDS:
        return rng.choice(RAW_FLAGS)
    if field in ALLOWED_VALUES:
        return rng.choice([str, str.upper])(
            rng.choice(
                NONSTANDARD_CATEGORIES if is_edge_case else ALLOWED_VALUES[field]
            )
        )
    if field in ("issue_description", "resolution_notes", "customer_name"):
        return _random_text(rng)
    return rng.choice(EMAIL_ADDRESSES if field == "customer_email" else LABELS)


def _random_raw_ticket(rng):
    def maybe_pad(value):
        return value and rng.choice(
            [value] * 6 + [f" {value}\n", f"{NBSP}{value}{WIDE_SPACE}"]
        )

    return {field: maybe_pad(_random_raw_value(rng, field)) for field in TICKET_FIELDS}


def _random_history_ticket(rng, ticket_id):
    ticket = {
        field: rng.choice([*ALLOWED_VALUES.get(field, LABELS), "", "missing", None])
        for field in TICKET_FIELDS
    }
    ticket |= {field: rng.choice(["Yes", "No", "yes", None]) for field in FLAG_FIELDS}
    ticket |= {
        field: (
            rng.choice(EDGE_CASE_NUMBERS)
            if rng.random() < 0.25
            else float(rng.randrange(1, 5))
        )
        for field in NUMERIC_FIELDS
    }
    created_at = rng.choice(
        [
            _random_timestamp(rng),
            START_TIME - timedelta(days=rng.randrange(0, 400, 45)),
            datetime(1500, 1, 31),
        ]
    )
    resolution_time = timedelta(
        hours=rng.choice([-1, 0, 2, 24, 100]), microseconds=rng.choice([0, -1])
    )
    return ticket | {
        KEY: ticket_id,
        "customer_email": rng.choice(
            [*EMAIL_ADDRESSES, " RELAY@desk.example" + NBSP, None]
        ),
        "product": f"product {rng.randrange(400)}",
        "language": None,
        "issue_description": _random_text(rng),
        "resolution_notes": _random_text(rng),
        CREATED: rng.choice([created_at] * 6 + [None]),
        RESOLVED: rng.choice([created_at + resolution_time] * 4 + [None]),
    }


def _random_csv_records(rng):
    def format_record(values, quote_all=False):
        texts = [value or "" for value in values]
        return ",".join(
            (
                '"' + t.replace('"', '""') + '"'
                if quote_all or set(t) & set(',"\r\n')
                else t
            )
            for t in texts
        )

    def generate_csv(columns, num_rows, quote_all=False):
        tickets = [_random_raw_ticket(rng) for _ in range(num_rows)]
        return [
            format_record(columns, quote_all),
            *[format_record(map(ticket.get, columns), quote_all) for ticket in tickets],
        ]

    header = format_record(TICKET_FIELDS)
    # These records are corrupted on purpose.
    corrupt_records = [
        "",
        "901",
        " ",
        '902,"closed"then',
        '903,in"side,x',
        "904" + "," * 30,
        header,
        '905,"a\n\n""b""\n",c',
    ]
    files = {
        "a.csv": [
            *generate_csv(TICKET_FIELDS, 150),
            *corrupt_records,
            '906,"cut off,\nhere\n',
        ],
        "B shuffled+é 100%.csv": [
            "",
            "",
            *generate_csv(
                [*rng.sample(TICKET_FIELDS[1:], 20), "extra", KEY, "extra"], 40
            ),
        ],
        "_quoted[1]*": generate_csv(TICKET_FIELDS, 30, quote_all=True),
        "sub/marked.csv": [
            BOM + '"ticket_id",status,status',
            "907,first,second",
            "908",
            '909,"",NA',
        ],
        "mark_only.csv": [BOM, "ticket_id", "912"],
        "marks_throughout.csv": [BOM + "ticket_id"] * 150,
        "no_key.csv": ["case_ref, ticket_id", "1,2", '3,"x"y', "4,5,6"],
        "broken_header.csv": ['"ticket_id"x,status', "910,Open"],
        "header_only.csv": [header],
        "empty.csv": [""],
        "": ["ticket_id", "911"],
    }
    file_records = [(name, text) for name, records in files.items() for text in records]
    return [
        {"record_id": 3 * n, "file_name": name, "record_text": text}
        for n, (name, text) in enumerate(file_records)
    ]
