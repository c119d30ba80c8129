"""Small edge-case datasets for all tables. All names, addresses and malformed files are synthetic.

Values are sampled from short lists, so ties, duplicates, boundary values and nulls are common.
Foreign keys are skewed, with a third of the rows sharing one key, and some are orphaned.
"""

import csv
import io
import json
import random
from datetime import date, timedelta
from decimal import Decimal

from estate_analytics.entities import DEMAND_STORE, DOCUMENT_STORE, TEXT
from tests.helpers import document_id, make_landed_file

MAX_ID = 2**63 - 1
CITIES = ["Arn", "Arn", "Arn", "Bex", "arn", "Arn ", "", "Ké", "Ké", "🏠", "Ａ", None]
TYPES = ["Flat", "Flat", "Flat", "Villa", "flat", "", None]
NAMES = ["Ana Vel", "Ana Vel", "Bo Rask", "ana vel", "Cy D'ar", "", None]
TEXTS = [
    "fine",
    "a, b",
    'say "no"',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    " pad ",
    "é 🏠",
    "",
    None,
]
AMOUNTS = "-1 0 0.01 60000 80000.01 90000 90000.01 150000.55 199999.99 200000 400000 9999999999.99"
DAYS = [
    date(2025, 6, 30) - timedelta(days_ago)
    for days_ago in (-40, 0, 1, 7, 8, 15, 16, 20, 21, 30, 31)
]
# A date in the Julian-Gregorian cutover gap, a leap day, a DST transition and the maximum date.
EDGE_CASE_DAYS = [
    date(1582, 10, 10),
    date(2024, 2, 29),
    date(2025, 3, 9),
    date(9999, 12, 31),
]
BAD_DAYS = [
    "",
    "2025-02-30",
    "2025-6-1",
    " 2025-06-01",
    "2025-06-01\n",
    "0000-01-01",
    "soon",
    None,
]
TIMES_OF_DAY = [
    "00:00:00",
    "02:00:00",
    "02:30:00",
    "03:00:01",
    "03:10:00",
    "23:45:00",
    "23:59:59",
]
BAD_TIMES = [
    "2025-06-01T24:00:00",
    "2025-06-01T10:00:60",
    "2025-06-01 10:00:00",
    *BAD_DAYS,
]
BAD_VALUES = [
    "1e5",
    " 70",
    "+7",
    "7.",
    "1,5",
    "٧",
    "9" * 23,
    "-0",
    "007",
    "1.005",
    "2025-02-30",
]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    tables = _generate_stored_tables(rng)
    tables["landed_files"] = _generate_landed_files(
        rng, tables, _generate_stored_tables(rng)
    )
    tables["customer_moves"] = [
        {
            "customer_id": rng.choice([1, 1, 1, *range(12), MAX_ID, None]),
            "move_date": rng.choice([*DAYS, *EDGE_CASE_DAYS[:3], None]),
            "previous_city": rng.choice(CITIES),
        }
        for _ in range(50)
    ]
    burst_fields = {"ip_address": "2001:db8::1", "action": "search"}
    tables["site_activity_logs"] += [
        {
            **burst_fields,
            "mongo_id": document_id(1000 + n),
            "timestamp": f"2025-03-09T02:0{n // 2}:59",
        }
        for n in range(12)
    ]
    return tables


def _generate_stored_tables(rng):
    choice = rng.choice

    def make_ids(count):
        return [*range(1, count), MAX_ID]

    def random_foreign_key(count):
        return 1 if rng.random() < 1 / 3 else choice([*make_ids(count), 999, None])

    def random_amount():
        return choice([*map(Decimal, AMOUNTS.split()), None])

    def random_date():
        return choice([*DAYS, None])

    def random_date_string():
        valid = choice([*DAYS, *EDGE_CASE_DAYS]).isoformat()
        return valid if rng.random() < 0.85 else choice(BAD_DAYS)

    def random_timestamp_string():
        valid = f"{choice([*DAYS[:6] * 2, *EDGE_CASE_DAYS])}T{choice(TIMES_OF_DAY)}"
        return valid if rng.random() < 0.85 else choice(BAD_TIMES)

    def make_table(key_column, keys, **columns):
        def sample_value(values):
            return values() if callable(values) else choice(values)

        rows = [
            {
                key_column: k,
                **{name: sample_value(values) for name, values in columns.items()},
            }
            for k in keys
        ]
        return rng.sample(rows, len(rows))

    def make_collection(count, **columns):
        return make_table("mongo_id", map(document_id, range(count)), **columns)

    uuids = ["u-1", "u-1", "u-2", "U-2", "u-3", "u-4", "u-5", "u-6", "", None]
    events = make_collection(
        400,
        user_id=uuids,
        oracle_id=lambda: random_foreign_key(30),
        action=["login", "ask_agent", "ask_agent", "search", "Login", None],
        timestamp=random_timestamp_string,
        ip_address=["192.0.2.1", "192.0.2.1", "192.0.2.2", "2001:db8::1", "", None],
    )
    return {
        "customers": make_table(
            "id",
            make_ids(40),
            customer_code=["K-1", "K-234567🏠0", "K-234567890", None],
            full_name=NAMES,
            email=[
                *(f"{n}@x.example" for n in "abcdefghijéÉ"),
                " A@X.example ",
                " ",
                None,
            ],
            phone=[*(f"+99 {n}" for n in range(40)), "(99)-1", "none", None],
            registration_date=random_date,
            country=["Nord", "Nord", "Sud", "", None],
            city=CITIES,
        ),
        "property_requests": make_table(
            "request_id",
            make_ids(250),
            customer_id=lambda: random_foreign_key(30),
            request_date=random_date,
            property_type=TYPES,
            max_budget=random_amount,
            min_surface=[-5, 0, 49, 50, 51, 80, 81, None],
            preferred_city=CITIES,
            request_status=[
                "Active",
                "Active",
                "Active",
                "Closed",
                "closed",
                "Active ",
                None,
            ],
        ),
        "request_feedback": make_table(
            "id",
            make_ids(300),
            request_id=lambda: random_foreign_key(250),
            feedback_date=random_date,
            rating=[-3, 0, 1, 2, 3, 4, 4, 5, 5, 2**31 - 1, None],
            comments=TEXTS,
        ),
        "cities": [
            {
                "id": key,
                "city_name": name,
                "state": choice(["Up", None]),
                "zip_code": "007",
            }
            for key, name in zip(make_ids(len(CITIES)), CITIES, strict=True)
        ],
        "property_types": [
            {"id": key, "type_name": name, "description": choice(TEXTS)}
            for key, name in zip(make_ids(len(TYPES)), TYPES, strict=True)
        ],
        "owners": make_table(
            "id",
            make_ids(12),
            full_name=NAMES,
            email=["", None],
            created_at=random_date,
        ),
        "real_estate": make_table(
            "id",
            make_ids(120),
            price=random_amount,
            beds=[0, 2, 2_000_000_000, None],
            baths=[1, None],
            house_size=[
                *map(Decimal, ["-5.5", "0", "49.99", "50", "50.5", "80", "200"]),
                None,
            ],
            listed_date=random_date,
            is_available=[True, True, True, False, None],
            city_id=lambda: random_foreign_key(len(CITIES)),
            property_type_id=lambda: random_foreign_key(len(TYPES)),
            owner_id=lambda: random_foreign_key(9),
        ),
        "property_history": make_collection(
            300,
            property_id=uuids,
            oracle_id=lambda: random_foreign_key(60),
            previous_price=random_amount,
            new_price=random_amount,
            modification_date=random_date_string,
            reason=["renovation", "Renovation", "weak demand", "", None],
        ),
        "property_reviews": make_collection(
            200,
            property_id=uuids,
            oracle_id=lambda: random_foreign_key(60),
            review_date=random_date_string,
            rating=[0, 1, 2, 3, 4, 5, 10, None],
            reviewer=NAMES,
            comment_text=[*TEXTS, "  ", "\t"],
        ),
        "market_insights": make_collection(
            150,
            oracle_id=[1, None],
            city=CITIES,
            average_price=random_amount,
            average_surface=random_amount,
            timestamp=random_timestamp_string,
            trend=["rising", None],
        ),
        "site_activity_logs": rng.sample(events + events[:60] + events[:1] * 100, 560),
    }


def _generate_landed_files(rng, stored_tables, updated_tables):
    def generate_records(entity):
        """Yield a sample of stored and updated rows, with some values corrupted."""
        for row in rng.choices(
            stored_tables[entity.name] + updated_tables[entity.name],
            k=rng.randrange(30),
        ):
            record = {name: row.get(name) for name in entity.columns}
            if rng.random() < 0.25:
                non_text_columns = [
                    name for name, dtype in entity.columns.items() if dtype != TEXT
                ]
                record[rng.choice(non_text_columns)] = rng.choice([*BAD_VALUES, None])
            yield record

    files = []
    for entity in DEMAND_STORE * 8:
        files.append(
            make_landed_file(
                "csv",
                entity.name,
                _generate_csv_body(rng, entity, generate_records(entity)),
            )
        )
    for entity in (*DEMAND_STORE, *DOCUMENT_STORE) * 12:
        body = _generate_json_body(rng, generate_records(entity))
        files.append(
            make_landed_file("gateway", entity.name, body, hour=rng.randrange(3))
        )
    for entity in DOCUMENT_STORE * 6:
        records_without_ids = (
            {**record, "mongo_id": None, "oracle_id": None}
            for record in generate_records(entity)
        )
        files.append(
            make_landed_file(
                "dump",
                entity.name,
                _generate_json_body(rng, records_without_ids, indent=2),
            )
        )
    files += rng.sample(files, 15)
    files += [{**file, "body": None} for file in rng.sample(files, 15)]
    file_ids = rng.sample([*range(-1, len(files) - 2), MAX_ID], len(files))
    return [
        {**file, "file_id": file_id}
        for file_id, file in zip(file_ids, files, strict=True)
    ]


def _generate_csv_body(rng, entity, records):
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(entity.columns)
    for record in records:
        fields = list(record.values())
        writer.writerow(rng.choice([*[fields] * 20, fields[:3], [*fields, None], []]))
    return buffer.getvalue()


def _generate_json_body(rng, records, indent=None):
    objects = []
    for record in records:
        fields = {name: value for name, value in record.items() if rng.random() < 0.97}
        if "comment_text" in fields:
            fields["comment"] = fields.pop("comment_text")
        if mongo_id := fields.pop("mongo_id", None):
            fields["_id"] = rng.choice([*[{"$oid": mongo_id}] * 15, mongo_id, {}])
        objects.append({**fields, "unknown": [1.5, {"id": 2}]})

    def serialize_value(value):
        return (
            float(value)
            if isinstance(value, Decimal) and rng.random() < 0.7
            else str(value)
        )

    body = json.dumps(
        objects, default=serialize_value, indent=indent, ensure_ascii=rng.random() < 0.5
    )
    malformed_bodies = [
        body[: len(body) // 2],
        body + "]",
        '{"status": 503}',
        f"[{body}]",
        "[null]",
        " ",
    ]
    return rng.choice([*[body] * 20, f" {body}\n", *malformed_bodies])
