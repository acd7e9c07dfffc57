"""Small tables dominated by edge cases: nulls, ties, duplicates, extremes and malformed text.

All names, addresses, log lines and messages here are synthetic test data, and many of them are
corrupted on purpose.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from bindery.plans.entities import ENTITIES, ORDER_STATUSES, SEGMENTS, Entity
from bindery.plans.transfers.events import STATUS_BY_EVENT_TYPE
from tests.tables import Rows, at

EXTREME_IDS = [0, -1, 2**63 - 1, -(2**63)]
TEXTS = [
    "Ada",
    "ada",
    " Ada ",
    "",
    " ",
    "O'Hara",
    'say "hi"',
    "a,b",
    "two\nlines",
    "tab\t",
]
TEXTS += ["ŻÓŁĆ", "\U0001f4da", "￮", "null", "back\\slash", "end\r\n", "#1"]
EMAILS = [
    "a@x.test",
    "A@X.test",
    " a@x.test",
    "ż@x.test",
    "Ż@x.test",
    "none",
    "a@@x.test",
    "@",
]
COUNTRIES = ["Poland"] * 6 + [
    "Germany",
    "Spain",
    "PL",
    "poland",
    "other",
    None,
    *TEXTS[2:],
]
PRICES = ["9.99", "20.00", "20.00", "0.01", "149.50", "0.00", "-5.00", "9999999.99"]
QUANTITIES = [1, 1, 2, 3, 7, 0, -1, 2**31 - 1]
EDGE_CASE_TIMESTAMPS = [
    at("1500-06-01"),
    at("1969-12-31 23:59:59.5"),
    at("2019-12-31 23:59:59.999999"),
    at("2020-01-01"),
    at("2024-02-29 23:30"),
    at("2035-12-31 23:59:59.999999"),
    at("2036-01-01"),
]
TIMESTAMP_STRINGS = [
    "2025-03-01",
    "2025-03-01 10:00:00",
    "2025-03-31T23:30:00.5-02",
    "2025-03-01 00:10:00.123456+05:45",
    "2025-03-01T10:00:00Z",
]
INVALID_TIMESTAMP_STRINGS = [
    "2025-02-30",
    "2025-3-1",
    "2025-03-01 10:00",
    "2025-03-01 25:00:00",
    "infinity",
]
INVALID_TIMESTAMP_STRINGS += [
    "2025-03-01\n",
    "2025-03-01Z",
    "2025-03-01 10:00:00.1234567",
    "",
    "today",
]
AMOUNTS = [
    "12.50",
    " 200 ",
    "199.995",
    "-0.005",
    "+7",
    "12,50",
    "12.50 EUR",
    "1,2,3",
    "3,5 PLN",
]
AMOUNTS += [
    "1e3",
    ".5",
    "5.",
    "invalid",
    "",
    "9999999999.99",
    "9999999999.995",
    "5\n",
    "٥",
    None,
]
WAL_INJECTION_TEXT = "x' new-tuple: order_id[bigint]:5 order_status[text]:'PAID"


class EdgeCaseTableGenerator:
    """Generates all input tables from one seed. Key 1 is the hot key throughout."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self.pick = self._random.choice

    def all(self) -> dict[str, Rows]:
        """Generate the rows of every input table, keyed by table name."""
        return {
            "shop_customers": self._stored("customer_id", 30, self._customer),
            "authors": self._stored("author_id", 40, self._author),
            "books": self._stored("book_id", 30, self._book),
            "shop_orders": self._stored("order_id", 150, self._order),
            "order_items": self._stored("order_item_id", 500, self._item),
            "wal_changes": self._log(700),
            "customer_topic": self._with_copies([self._message(n) for n in range(400)]),
            "customers_raw": [self._extract(key) for key in self._keys(300)],
            "order_exports": self._with_copies([self._export() for _ in range(500)]),
            "book_reviews": self._with_copies(
                [self._review(key) for key in self._keys(200)]
            ),
            "outbox_events": [self._outbox_event(key) for key in self._keys(700)],
            "employees": [self._employee(key) for key in self._keys(60)],
            "pipeline_runs": [self._run(key) for key in self._keys(300)],
        }

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _mostly(self, default: object, *edge_cases: object) -> object:
        return self.pick(edge_cases) if self._chance(0.1) else default

    def _keys(self, count: int) -> list[int]:
        return self._random.sample(
            [*range(1, count + 1), *EXTREME_IDS], count + len(EXTREME_IDS)
        )

    def _link(self, count: int) -> int:
        return self._mostly(
            self.pick([1, *self._random.sample(range(count + 4), 2)]), *EXTREME_IDS
        )

    def _instant(self) -> datetime:
        timestamp = at("2024-11-01") + self.pick(range(60)) * timedelta(7.3)
        return self._mostly(timestamp, *EDGE_CASE_TIMESTAMPS)

    def _arrival(self) -> datetime:
        return at("2026-01-01") + timedelta(
            self.pick(range(0, 150, 10)), 0, self.pick([0, 1, 999])
        )

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self._random.sample(rows, len(rows) // 10) + rows[:1] * 40
        return self._random.sample(rows, len(rows))

    def _stored(self, key: str, count: int, row_factory) -> Rows:
        def make_row(key_value: int) -> dict:
            is_deleted = key_value != 1 and self._chance(0.1)
            return row_factory(key_value) | {
                key: key_value,
                "created_at": self.pick([None, self._instant()]),
                "updated_at": self.pick([None, self._instant()]),
                "source_lsn": self.pick(["FFFFFFFF/FFFFFFFF", "snapshot"]),
                "loaded_at": self._arrival()
                - timedelta(minutes=self.pick([60, 61, 9000])),
                "is_deleted": is_deleted,
                "deleted_at": (
                    self._instant()
                    if self._mostly(is_deleted, not is_deleted)
                    else None
                ),
            }

        return [make_row(key_value) for key_value in self._keys(count)]

    def _customer(self, _key: int) -> dict:
        return {
            "full_name": self.pick(TEXTS),
            "email": self.pick(EMAILS),
            "country": self.pick(["PL", "DE", "", None]),
            "city": self.pick(["Łódź", " Łódź", None]),
            "segment": self._mostly(self.pick(SEGMENTS), "retail", "RETAIL ", ""),
        }

    def _parent(self, key: int) -> int | None:
        """Pick a parent ID, covering a deep chain, self-loop, cycle, high fan-out and orphans."""
        parents = {2: 2, 3: 4, 4: 5, 5: 3, 20: 1} | {
            node: node - 1 for node in range(21, 40)
        }
        return parents.get(key, self._mostly(self._link(40), None))

    def _author(self, key: int) -> dict:
        return {
            "author_name": self.pick(TEXTS[:4]),
            "author_country": self.pick(["PL", "DE"]),
            "mentor_id": 25 if key == 1 else self._parent(key),
        }

    def _book(self, _key: int) -> dict:
        return {
            "author_id": self._link(40),
            "title": self.pick([*TEXTS, WAL_INJECTION_TEXT, "long " * 4000]),
            "isbn": self._mostly(
                f"97800000000{self.pick(range(10, 40))}", "1", "\U0001f4da" * 13
            ),
            "genre": self.pick(["Poetry", "poetry", "Crime", ""]),
            "publisher": self.pick(TEXTS[:4]),
            "price": Decimal(self.pick(PRICES)),
            "published_at": self._instant().date(),
        }

    def _order(self, _key: int) -> dict:
        return {
            "customer_id": self._link(30),
            "order_status": self._mostly(
                self.pick([*ORDER_STATUSES, "PAID"]), "paid", "PAID "
            ),
            "placed_at": self._instant(),
        }

    def _item(self, _key: int) -> dict:
        return {
            "order_id": self._link(150),
            "book_id": self._link(30),
            "quantity": self.pick(QUANTITIES),
            "price_each": Decimal(self.pick(PRICES)),
            "promotion_id": self.pick(
                [None, None, "P1", "p1", "", f"R{self.pick(range(60))}"]
            ),
            "promotion_name": self.pick(
                [None, None, "No Promotion", "\U0001f4da", "￮"]
            ),
            "discount_amount": self.pick([None, Decimal(self.pick(PRICES))]),
            "tax_amount": self.pick([None, Decimal(self.pick(PRICES))]),
        }

    def _log_value(self, value: object) -> str:
        if self._chance(0.04):
            bad_times = (f"'{text}'" for text in INVALID_TIMESTAMP_STRINGS[:6])
            return self.pick(
                ["null", "'null'", "NaN", "+1", "1.005", "9" * 20, "'7'", *bad_times]
            )
        if isinstance(value, datetime):
            return f"'{self.pick([*TIMESTAMP_STRINGS, value.isoformat(' ')])}'"
        if isinstance(value, (int, Decimal)):
            return str(value)
        return "null" if value is None else "'" + str(value).replace("'", "''") + "'"

    def _image(self, entity: Entity, key: int) -> str:
        row_factories = (
            self._customer,
            self._author,
            self._book,
            self._order,
            self._item,
        )
        row = dict(zip(ENTITIES, row_factories))[entity](key) | {entity.key: key}
        row |= {"created_at": self._instant(), "updated_at": self._instant()}
        fields = [
            (name, row[name])
            for name in entity.logged_columns
            if not self._chance(0.01)
        ]
        fields += self.pick(
            [[], [], [("gift_note", WAL_INJECTION_TEXT)], [(entity.key, 2)]]
        )
        if self._chance(0.1):
            self._random.shuffle(fields)
        types = ("text", "timestamp with time zone", "", "it's [odd")
        return " ".join(
            f"{n}[{self.pick(types)}]:{self._log_value(value)}" for n, value in fields
        )

    def _log_line(self) -> str:
        entity = self.pick(ENTITIES)
        key = self._link(self.pick([40, 170]))
        old = self._image(entity, key)
        new = self._image(entity, key)
        update = f"UPDATE: old-key: {old} new-tuple: {new}"
        body = self.pick(
            [f"INSERT: {new}", f"INSERT: {new}", update, update, f"DELETE: {old}"]
        )
        corrupt = (
            body[: self.pick(range(len(body)))],
            f"{body} ",
            f"{body}\n",
            f"UPDATE: {new}",
        )
        line = f"table oltp.{entity.name}: {self._mostly(body, *corrupt, 'TRUNCATE: x', 'insert:')}"
        unmatched = (
            f"table oltp.orders_archive: {body}",
            f"table oltpXorders: {body}",
            f" {line}",
        )
        return self._mostly(line, "BEGIN 1", "COMMIT 1", "", *unmatched)

    def _log(self, count: int) -> Rows:
        def make_event() -> dict:
            lsn = (
                f"{self.pick([0, 9, 16, 2**31, 2**32 - 1]):X}/{self.pick(range(20)):X}"
            )
            return {
                "lsn": self._mostly(
                    lsn, lsn.lower(), f"0{lsn}", "", "1/2/3", "123456789/1"
                ),
                "xid": self.pick(["9", "10"]),
                "slot_name": self.pick(["north", "south"]),
                "data": self._log_line(),
            }

        events = self._with_copies([make_event() for _ in range(count)])
        return [row | {"received_at": self._arrival()} for row in events]

    def _json_integer(self, value: int) -> object:
        edge_cases = (
            None,
            str(value),
            value + 0.5,
            2**63,
            True,
            [value],
            {"value": value},
        )
        return self.pick(edge_cases) if self._chance(0.04) else value

    def _json_text(self, document: dict) -> str:
        fields = self._random.sample(list(document.items()), len(document))
        text = json.dumps(dict(field for field in fields if not self._chance(0.02)))
        corrupt = (text[:-1], f"{text}x", text * 2, f"[{text}]", "", "7")
        return self._mostly(text, f" {text}\n", *corrupt)

    def _message(self, index: int) -> dict:
        key, received_at = self._link(12), self._arrival()

        def make_row_image() -> dict | None:
            row = {
                "id": self._json_integer(key),
                "customer_name": self._mostly("Ada", None, *TEXTS),
                "email": self._mostly(None, *EMAILS),
                "status": self.pick(["ACTIVE", "ACTIVE", None]),
                "updated_at": self.pick(
                    [*TIMESTAMP_STRINGS, *INVALID_TIMESTAMP_STRINGS, None]
                ),
            }
            return self._mostly(row, None, {"id": key})

        lag_ms = self.pick([-5, 0, 300_000, 300_001, 10**9])
        source = {
            "lsn": self._link(60),
            "ts_ms": int(received_at.timestamp()) * 1000 - lag_ms,
        }
        envelope = {
            "before": make_row_image(),
            "after": make_row_image(),
            "source": {
                name: self._json_integer(value) for name, value in source.items()
            },
            "op": self._mostly(self.pick("rcuuud"), "t", "U", None),
        }
        return {
            "topic_offset": index // 3,
            "topic_partition": index % 3,
            "message_value": self._mostly(self._json_text(envelope), None),
            "received_at": received_at,
        }

    def _extract(self, key: int) -> dict:
        clean = {"full_name": "Ada", "email": "a@x.test", "country": "PL", "city": None}
        dirty = self._customer(key)
        return {
            name: self._mostly(value, dirty[name], None)
            for name, value in clean.items()
        } | {
            "raw_event_id": key,
            "source_customer_id": self._mostly(self._link(30), None),
            "segment": self.pick(["RETAIL", " RETAIL", "PREMIUM", None]),
            "created_at": self.pick(
                [*TIMESTAMP_STRINGS, *INVALID_TIMESTAMP_STRINGS, " 2025-03-01 ", None]
            ),
            "updated_at": self._mostly(self._instant(), None),
            "ingested_at": self._instant(),
            "batch_id": self.pick(["b1", None]),
            "source_system": self.pick(["crm", "web", None]),
        }

    def _export(self) -> dict:
        day = (
            (at("2024-11-01") + timedelta(self.pick(range(0, 120, 5))))
            .date()
            .isoformat()
        )
        price = self.pick(
            [49.75, 50.0, 100.0, 150.0, 0.0, -3.25, self.pick(range(900)) / 4]
        )
        statuses = [
            "paid",
            "paid",
            "paid",
            "cancelled",
            " Refunded",
            " PAID ",
            "paid\t",
            "",
            None,
        ]
        return {
            "order_id": self._link(300),
            "customer_id": self._mostly(self._link(30), None),
            "book_id": self._mostly(self._link(30), None),
            "placed_at": self._mostly(
                day, None, f" {day}", TIMESTAMP_STRINGS[1], *INVALID_TIMESTAMP_STRINGS
            ),
            "status": self.pick(statuses),
            "channel": self.pick(["web", " WEB ", "Żabka", "", None]),
            "quantity": self._mostly(self.pick(QUANTITIES[:-1]), None),
            "price_each": self._mostly(
                price, None, float("nan"), float("inf"), float("-inf")
            ),
            "amount": self.pick(AMOUNTS),
            "country": self.pick(COUNTRIES),
        }

    def _review(self, key: int) -> dict:
        return {
            "review_id": key,
            "customer_id": self._mostly(self._link(6), None),
            "book_id": self._link(30),
            "rating": self.pick([None, *range(7)]),
            "helpful_votes": self.pick([None, 0, 3, 2**31 - 1]),
            "reviewed_at": self._arrival(),
        }

    def _outbox_event(self, key: int) -> dict:
        event_types = [
            *STATUS_BY_EVENT_TYPE,
            *["TransferRequested"] * 5,
            *["MoneyDebited"] * 2,
        ]
        is_deposit = self._chance(0.2)
        event_type = "AccountBalanceChanged" if is_deposit else self.pick(event_types)
        amount = self.pick(
            [400, 12.5, -30] if is_deposit else [0.01, 12.5, 40, 99.99, 700, 0, -1]
        )
        account_fields = (
            ("accountId",) if is_deposit else ("fromAccountId", "toAccountId")
        )
        payload = {name: self._json_integer(self._link(5)) for name in account_fields}
        payload["amount"] = self._mostly(amount, None, "12.50", 1.005, 1e10, 1e22, [1])
        return {
            "event_id": 10**6 if key == 2**63 - 1 else key,
            "aggregate_type": self._mostly(
                "ACCOUNT" if is_deposit else "TRANSFER", "ACCOUNT", ""
            ),
            "aggregate_id": self._link(400),
            "event_type": self._mostly(event_type, ""),
            "payload": self._json_text(payload),
            "status": self.pick(["NEW", "PUBLISHED", "FAILED", "new"]),
            "created_at": self._arrival(),
            "published_at": self.pick([None, self._arrival()]),
            "retry_count": self.pick(range(3)),
        }

    def _employee(self, key: int) -> dict:
        return {
            "id": key,
            "manager_id": None if key == 1 else self._parent(key),
            "name": None if key in (7, 35) else self.pick(TEXTS),
            "salary": self.pick([None, Decimal("1200.50"), Decimal("99999999.99")]),
        }

    def _run(self, key: int) -> dict:
        started_at = at("2025-11-01") + timedelta(self.pick(range(0, 240, 15)))
        duration = timedelta(minutes=self.pick([0, 0.5, 60, 61, -1, 45_000]))
        lsn = f"{self.pick([0, 9, 16, 2**31]):X}/{self.pick(range(20)):X}"
        count_columns = ("rows_read", "rows_written", "rows_failed")
        return {name: self.pick([0, 7, 2**63 - 1]) for name in count_columns} | {
            "run_id": key,
            "pipeline_name": self._mostly(
                self.pick(["orders", "orders", "Orders"]), *TEXTS
            ),
            "layer": self.pick(["bronze", "gold", ""]),
            "status": self.pick(
                ["SUCCESS", "PARTIAL", "FAILED", "FAILED", "RUNNING", "success"]
            ),
            "started_at": started_at,
            "finished_at": self._mostly(started_at + duration, None),
            "duplicate_rows": self.pick([None, 3]),
            "slot_name": self.pick(["north", "south", "idle", None]),
            "last_lsn": self._mostly(lsn, None, "", "1/2/3"),
        }
