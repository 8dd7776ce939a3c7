"""Small tables sampled from edge-case values, so that ties, duplicates and nulls are common.

All IDs, names and payloads are synthetic, and many are deliberately malformed.
"""

import json
import random
from datetime import date, datetime, timedelta

STUDENTS = ["", "a", "A", "a ", "é", "é", "ｚ", "😀", *(f"s{n}" for n in range(40))]
CLIENTS = ["@site", "@site", "@site", "@phone", "", "@", "@site@old"]
CATEGORIES = [
    *["disciplina", "arquivo"] * 6,
    *[
        None,
        "null",
        "",
        "Arquivo",
        "disciplina ",
        "a.b",
        "a`b",
        "user_key",
        "COUNT_ALL_ACCESS",
    ],
]
CATALOG_IDS = [None, 1, 1, 2, 3, 4, 5, -6, 1199555, 1199555, 98765432101]
CATALOG_TEXTS = [
    *["1", "2", "3", "4", " 2 ", "003", "+4", "-6", "1199555", "98765432101"],
    *[None, "", "x", "1.0", "1e0", "\t1", "1\n", "1 2", "77", "9" * 30],
]
NAMES = [None, "", "Law", "law", "Law ", "Érica", "Zoo", "ｚ", "😀", "long " * 8000]
PLACES = [None, "", " ", "Évora", " évora ", "Evora", "Porto"]
PLANS = [None, "monthly", "Monthly", " monthly ", "semester", "yearly", "trial", ""]
BASE_DATES = [
    *(datetime(2023, 12, day) for day in (24, 28, 29, 31)),
    *(datetime(2024, 1, day) for day in (1, 5, 8, 15, 31)),
    *(datetime(2024, 2, day) for day in (1, 12, 26)),
    *(datetime(2024, 3, day) for day in (1, 4, 10, 11)),
]
OUTLIER_DATES = [
    *[datetime(1, 1, 3), datetime(1582, 10, 10), datetime(1970, 1, 1)],
    *[datetime(2020, 12, 2), datetime(2036, 2, 7), datetime(9999, 12, 28)],
]
OFFSET_SECONDS = [-1801, -1, 0, 0, 1, 600, 1800, 1801, 3600, 5400, 7200, 9000]
DELAY_SECONDS = [
    0,
    0,
    0,
    0.5,
    30,
    1800,
    3600,
    3600.001,
    -3600,
    -3600.001,
    86400,
    86401,
    -86400,
]
INVALID_TIMESTAMPS = [
    *[None, "", 7, "2024-03-05", "2024-03-05T10:00:00Z", "05/03/2024 10:00:00"],
    *[
        "2024-02-30 10:00:00",
        "2024-03-05 24:00:00",
        "2024-3-5 10:00:00",
        " 2024-03-05 10:00:00",
    ],
    *[
        "2024-03-05 10:00:00.5",
        "2024-03-05 10:00:00.123456",
        "2024-03-05 10:00:00.1234567",
    ],
]
MALFORMED_LINES = [
    "",
    "  ",
    "\t",
    "\r",
    "ping",
    "{}",
    "null",
    "12",
    '"text"',
    '{"uuid":"e1","nth":',
]
INVALID_INTEGERS = [None, "7", 7.5, 7.0, 2**31, "", True, [1], {"nth": 1}]


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all eleven tables, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    catalogs = {
        "universities": "university",
        "courses": "course",
        "subjects": "subject",
    }
    return {
        **{table: generator.catalog(entity) for table, entity in catalogs.items()},
        "students": generator.with_repeats(generator.student, 70),
        "subscriptions": generator.with_repeats(generator.payment, 90),
        "page_events": generator.with_repeats(generator.click, 1500),
        "catalog_export": generator.exports(
            dict.fromkeys(catalogs, generator.catalog_record)
        ),
        "account_export": generator.exports(
            {
                "students": generator.student_record,
                "subscriptions": generator.payment_record,
            }
        ),
        "event_lines": generator.lines(generator.click_record, "at", 400),
        "session_lines": generator.lines(
            generator.session_record, "SessionStartTime", 900
        ),
        "follow_lines": generator.lines(generator.follow_record, "FollowDate", 700),
    }


class _RandomDataGenerator(random.Random):
    def student_id(self) -> str | None:
        """Sample a student ID, skewed so that about a third of all rows share one hot key."""
        if self.random() < 1 / 3:
            return "s0"
        return self.choice([None, *STUDENTS[: self.randint(1, len(STUDENTS))]])

    def user_key(self) -> str | None:
        student_id = self.student_id()
        return None if student_id is None else student_id + self.choice(CLIENTS)

    def time(self) -> datetime:
        return self.choice(BASE_DATES * 4 + OUTLIER_DATES) + timedelta(
            seconds=self.choice(OFFSET_SECONDS)
        )

    def mostly(self, default: object, alternatives: list) -> object:
        return default if self.random() < 0.85 else self.choice(alternatives)

    def with_repeats(self, factory, count: int) -> list[dict]:
        rows = [factory() for _ in range(count)]
        return rows + self.choices(rows, k=count // 5)

    def catalog(self, entity: str) -> list[dict]:
        rows = [
            {f"{entity}_id": key, f"{entity}_name": self.choice(NAMES)}
            for key in CATALOG_IDS
        ]
        return rows + self.choices(rows, k=3)

    def student(self) -> dict:
        return {
            "student_id": self.choice([None, *STUDENTS]),
            "registered_date": self.mostly(self.time(), [None]),
            "state_name": self.choice(PLACES),
            "city_name": self.choice(PLACES),
            "university_id": self.choice(CATALOG_TEXTS),
            "course_id": self.choice(CATALOG_TEXTS),
            "signup_source": self.choice([None, "email", " Email", "social"]),
        }

    def payment(self) -> dict:
        return {
            "student_id": self.student_id(),
            "payment_date": self.mostly(self.time(), [None]),
            "plan_type": self.choice(PLANS),
        }

    def click(self) -> dict:
        return {
            "event_uuid": self.mostly(f"e{self.randrange(900)}", [None, "", "E1"]),
            "event_at": self.mostly(self.time(), [None]),
            "user_key": self.user_key(),
            "page_category": self.choice(CATEGORIES),
            "page_name": self.mostly(f"/page/{self.randrange(9)}", [None, "", "/😀"]),
            "session_uuid": self.mostly(f"v{max(self.randrange(-20, 40), 0)}", [None]),
            "install_uuid": self.mostly(f"d{self.randrange(12000)}", [None]),
            "marketing_source": self.choice([None, None, "mail", "ads"]),
            "marketing_medium": self.choice([None, "paid", "free"]),
            "marketing_campaign": self.choice([None, "spring", "fall"]),
            "platform": self.choice([None, "web", "app"]),
            "user_type": self.choice([None, "free", "paying"]),
            "custom_4": self.choice([None, "", "null", 'two\nlines, "quoted" 😀']),
            "nth": self.choice([None, 1, 2]),
            "device_new": self.choice([None, True, False]),
        }

    def catalog_record(self) -> dict:
        return {
            "Id": self.choice([None, 1, 2, -(2**31)]),
            "Name": self.choice([*NAMES, 12]),
        }

    def student_record(self) -> dict:
        return {
            "Id": self.choice([None, *STUDENTS[1:30]]),
            "RegisteredDate": self.mostly(str(self.time()), INVALID_TIMESTAMPS),
            "State": self.choice(PLACES),
            "UniversityId": self.mostly(1, [None, "1", " 1"]),
            "CourseId": self.mostly(2, [None, "2", 10, 98765432101]),
        }

    def payment_record(self) -> dict:
        paid_at = self.mostly(str(self.time()), INVALID_TIMESTAMPS)
        return {
            "StudentId": self.student_id(),
            "PaymentDate": paid_at,
            "PlanType": self.choice(PLANS),
        }

    def click_record(self) -> dict:
        return {
            "uuid": self.mostly(f"e{self.randrange(800, 1100)}", [None, "", 12]),
            "studentId_clientType": self.mostly(self.user_key(), ["new@site"]),
            "Page Category": self.choice([*CATEGORIES, "ARQUIVO", "fresh"]),
            "nth": self.mostly(2**31 - 1, INVALID_INTEGERS),
            "clv_total": self.mostly(-3, INVALID_INTEGERS),
            "device_new": self.mostly(False, [None, "true", 1]),
            "os_ver": self.choice(["12.1", 11]),
            "score": self.choice([None, 1, 2.5, 1e30, "3", "NaN"]),
        }

    def session_record(self) -> dict:
        client = self.choice([None, "site", "Site", 3])
        return {"StudentId": self.student_id(), "StudentClient": client}

    def follow_record(self) -> dict:
        subject_id = self.mostly(self.randint(-6, 9), INVALID_INTEGERS)
        return {"StudentId": self.student_id(), "SubjectId": subject_id}

    def disturbed(self, record: dict) -> dict:
        """Return the record with shuffled keys, occasionally dropping, uppercasing or nesting one."""
        fields = self.sample(list(record.items()), len(record))
        (key, value), rest = fields[0], fields[1:]
        first = self.mostly(
            {key: value}, [{}, {key.upper(): value}, {"debug": {key: value}}]
        )
        return first | dict(rest)

    def lines(self, factory, time_key: str, count: int) -> list[dict]:
        def generate_event() -> dict:
            event_time = self.time()
            return {
                "time": event_time,
                "record": factory()
                | {time_key: self.mostly(str(event_time), INVALID_TIMESTAMPS)},
            }

        lines = []
        for line_id, event in enumerate(self.with_repeats(generate_event, count)):
            record = self.disturbed(event["record"])
            payload = json.dumps(
                record, ensure_ascii=line_id % 2 == 0, indent=self.mostly(None, [1])
            )
            lines.append(
                {
                    "line_id": line_id,
                    "received_at": event["time"]
                    + timedelta(seconds=self.choice(DELAY_SECONDS)),
                    "file_name": f"clicks-{line_id % 3}.json",
                    "payload": self.mostly(payload, [*MALFORMED_LINES, payload[:-1]]),
                }
            )
        return lines

    def exports(self, factories: dict) -> list[dict]:
        """Generate six daily exports per dataset; the third and the latest have malformed lines."""
        malformed = ["", "[", "[null]", "[1]", "[[]]", '{"Id":1}', '[{"Id":1},', "null"]
        mistyped = ['[{"Id":"1"}]', '[{"Id":1.5}]', '[{"Id":2147483648}]']
        lines = []
        for dataset, factory in factories.items():
            for day in range(5, 11):
                arrays = [
                    [self.disturbed(factory()) for _ in range(size)]
                    for size in (0, 15, 30)
                ]
                payloads = [json.dumps(array) for array in arrays]
                payloads += {
                    7: [self.choice(malformed)],
                    9: mistyped,
                    10: malformed,
                }.get(day, [])
                export = {"dataset": dataset, "export_date": date(2024, 3, day)}
                lines += [export | {"payload": payload} for payload in payloads]
        return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]
