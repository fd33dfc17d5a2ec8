"""Generate a small dataset of edge cases. All IDs, names and malformed lines are synthetic."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from orderlift.schemas import ORDERS_SCHEMA
from tests.support import write_data_folder

CUSTOMERS = [
    *(f"c{number:02}" for number in range(40)),
    "",
    "C01",
    "c01 ",
    "é",
    "￮",
    "😀",
]
LABELS = [*["control", "target"] * 8, None, "", "control ", "Target", 'a,"b"\nc', "NA"]
AMOUNTS = [
    None,
    math.nan,
    0.0,
    0.0,
    -10.1,
    10.1,
    10.1,
    20.2,
    30.3,
    0.01,
    999_999_999.99,
]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(2023, 12, 15, 12),
    datetime(2024, 1, 31, 23, 59, 59, 999_999),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 31, 23, 59, 59, 999_999),
    datetime(2025, 1, 1),
    datetime(2025, 1, 1, 0, 0, 0, 500),
]
EDGE_CASE_LINES = [
    "",
    " \t",
    "null",
    "7",
    '"text"',
    "[]",
    '[{"order_id":"o1"},{"order_id":"o2"}]',
    "{}",
    "{'order_id':'o1'}",
    '{"order_id":"o1"',
    '{"order_id":"o1",}',
    '{"order_id":"o1"} and more',
    '{"order_id":"o1"},{"order_id":"o2"}',
    '{"order_id":"o1"},{"end":""}]}',
    '{"order_id":"o1","order_total_amount":NaN}',
    ' {"order_id":"o1","order_id":"o\\u0032","customer_id":"c01"} ',
    '{"order_id":3,"customer_id":"c02","order_total_amount":"4.5","order_created_at":20250101}',
    '{"order_id":{"a":1,"a":2},"customer_id":["c01"],"merchant_id":true,"Order_ID":"o4"}',
    '{"order_id":"o5","order_total_amount":1e2,"order_created_at":"2025-02-30T10:00:00Z"}',
    '{"order_id":"o6","order_total_amount":5,"order_total_amount":null,"":"no name"}',
    '{"order_id":"#o7","customer_id":"c03","order_created_at":"2025-01-01T01:00:00.5+03:30"}',
]


def write_edge_case_folder(folder: Path, seed: int = 0) -> str:
    """Write tables with nulls, duplicates and skew (one customer has a third of the orders)."""
    rng = random.Random(seed)
    customer_ids = [*CUSTOMERS, None]
    signup_times = [None, datetime(2021, 5, 1), datetime(2023, 7, 9, 8, 7, 6)]
    consumers = [
        (
            customer_id,
            rng.choice([True, True, False, None]),
            rng.choice(signup_times),
            rng.choice(LABELS),
        )
        for customer_id in [
            "c00",
            None,
            *rng.sample(customer_ids, 38),
            *rng.choices(customer_ids, k=8),
        ]
    ]
    assignments = [
        (customer_id, rng.choice(LABELS))
        for customer_id in [
            "c00",
            None,
            *rng.sample(customer_ids, 40),
            *rng.choices(customer_ids, k=12),
        ]
    ]
    orders = []
    for index in range(400):
        is_duplicate = orders and rng.random() < 0.1
        order = (
            dict(rng.choice(orders))
            if is_duplicate
            else _generate_order(rng, index, customer_ids)
        )
        orders.append(order | {"record_no": 2**53 + 3 * index})
    lines = [*EDGE_CASE_LINES, *(_line(rng, order) for order in rng.sample(orders, 60))]
    rng.shuffle(lines)
    rng.shuffle(orders)
    return write_data_folder(
        folder,
        consumers=consumers + consumers[:5],
        ab_assignments=assignments + assignments[:5],
        delivery_orders=[
            [order.get(name) for name in ORDERS_SCHEMA.names] for order in orders
        ],
        order_feed=[(5 * index - 20, line) for index, line in enumerate(lines)],
    )


def _generate_order(
    rng: random.Random, index: int, customer_ids: list[str | None]
) -> dict:
    created_at = datetime(2024, 11, 20) + timedelta(
        hours=5 * index, seconds=-(10 ** rng.uniform(0, 6))
    )
    return {
        "order_id": None if rng.random() < 0.05 else f"o{index}",
        "customer_id": "c00" if rng.random() < 1 / 3 else rng.choice(customer_ids),
        "merchant_id": rng.choice([None, "m1", "m1", "m2", "M3", "ñ"]),
        "order_created_at": (
            rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.2 else created_at
        ),
        "order_total_amount": (
            rng.choice(AMOUNTS)
            if rng.random() < 0.3
            else round(rng.lognormvariate(3, 1), 2)
        ),
        "cpf": rng.choice([None, "", str(rng.randrange(900))]),
        "delivery_address_external_id": rng.choice([None, "", str(rng.randrange(900))]),
        "merchant_latitude": rng.choice([None, math.nan, 1.5]),
        "items": rng.choice([None, [], [None], [{"product": "tea", "quantity": 1}]]),
    }


def _line(rng: random.Random, order: dict) -> str:
    created_at = order["order_created_at"]
    amount = order["order_total_amount"]
    record = {name: order[name] for name in ("order_id", "customer_id", "merchant_id")}
    record["order_created_at"] = created_at and created_at.isoformat() + rng.choice(
        ["Z", "Z", "-03:00", ""]
    )
    record["order_total_amount"] = rng.choice([amount, amount, 12.5])
    return json.dumps(record, ensure_ascii=rng.random() < 0.5)
