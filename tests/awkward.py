"""A small test warehouse covering edge cases that are rare in production logs.

All data, including the corrupted export text, is synthetic.
"""

import random
from datetime import date, datetime, timedelta

from pulsemill.sources import schemas
from tests.support import WarehouseBuilder, at

HOT_USER_ID = 7
USERS = [*range(1, 60), -5, 2**40 + 1, 2**63 - 1, -(2**63), None]
ACTIONS = ["view"] * 12 + ["like"] * 5 + [None, "", "View", " like", "share"]
AGES = [18, 19, 25, 30, 42, 100, 9, -1, None]
OS_VALUES = ["iOS", "Android"] * 6 + [
    *(None, "", "iOS ", "ios", r"\N", "a\tb", "a\nb", '"TV", 4'),
    *("Lumé", "Lumé", "～", "\U0001f600", "x" * 1500),
]
# Start times of two-hour event bursts, placed on day, week and report boundaries.
PERIOD_STARTS = [
    *("1969-12-31 23:00", "2022-05-22 23:00", "2022-05-31 23:00", "2022-06-20 23:00"),
    *("2022-07-05 23:00", "2022-07-06 23:00", "2022-07-12 23:00", "2022-07-13 23:00"),
    *("2022-07-15 18:00", "2022-07-18 18:00", "2022-07-19 18:00", "2022-07-19 23:00"),
    *("2022-07-20 18:00", "2022-07-20 23:00", "2022-07-21 18:00", "2022-07-24 09:00"),
]
ARRIVAL_DELAYS = [0] * 10 + [
    1,
    60,
    899,
    900,
    3600,
    3601,
    4499,
    4500,
    86_400,
    87_300,
    400_000,
    -1,
    -250_000,
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2022-02-30 10:00:00",
        "2022-07-10 24:00:00",
        "2022-07-10 10:00:60",
        "2022-7-10 10:00:00",
    ),
    *(
        "2022-07-10T10:00:00",
        "2022-07-10 10:00:00 ",
        "2022-07-10 10:00:00.5",
        "2022-07-10",
        "",
    ),
    *(r"\N", "0000-01-01 00:00:00", "1582-10-10 00:00:00", "2020-02-29 23:59:59"),
]
EDGE_CASE_NUMBERS = [
    *("", " 1", "+1", "1.0", "1e3", "-", "--1", "١", "1\r", "1 ", "007", "-0", r"\N"),
    *(str(2**31), str(-(2**31)), str(2**63), str(-(2**63)), "0" * 30 + "1"),
]


def build(tables: WarehouseBuilder, seed: int = 11) -> WarehouseBuilder:
    rng = random.Random(seed)
    feed = [_random_feed_event(rng) for _ in range(4000)]
    messages = [_random_message(rng) for _ in range(1500)]
    for name, rows in ((schemas.FEED, feed), (schemas.MESSAGES, messages)):
        redelivered = [
            r | {"arrived_at": r["arrived_at"] + timedelta(minutes=5)}
            for r in rows[:50]
        ]
        tables.add(name, rows[::2] + rows[:80])
        tables.add(name, rows[1::2] + redelivered)
    tables.add(schemas.FEED_EXPORTS, _random_exports(rng, ["action", "exp_group"]))
    tables.add(schemas.MESSAGE_EXPORTS, _random_exports(rng, ["reciever_id"]))
    tables.add(schemas.SLICE_LOADS, [_random_slice_load(rng) for _ in range(300)] * 2)
    tables.add(schemas.EXPERIMENT_PLANS, _make_plans())
    tables.add(schemas.ALERT_RULES, _make_rules())
    tables.add(schemas.OUTBOX, _make_outbox_rows())
    return tables


def _random_event(rng: random.Random) -> dict:
    uniform_offset = rng.randrange(7200)
    boundary_offset = 900 * rng.randrange(8)
    seconds = rng.choice(
        [uniform_offset, boundary_offset, 900 * rng.randrange(8) - 1e-6]
    )
    event_time = at(rng.choice(PERIOD_STARTS)) + timedelta(seconds=seconds)
    return {
        "event_time": event_time,
        "arrived_at": max(
            event_time + timedelta(seconds=rng.choice(ARRIVAL_DELAYS)),
            datetime(2022, 5, 1),
        ),
        "user_id": HOT_USER_ID if rng.random() < 1 / 3 else rng.choice(USERS),
        "age": rng.choice(AGES),
        "gender": rng.choice([0, 1, 1, None]),
        "os": rng.choice(OS_VALUES),
    }


def _random_feed_event(rng: random.Random) -> dict:
    event = _random_event(rng)
    exp_group = rng.choice([(event["user_id"] or 0) % 4] * 12 + [None, 1, 2, 4])
    return event | {"action": rng.choice(ACTIONS), "exp_group": exp_group}


def _random_message(rng: random.Random) -> dict:
    event = _random_event(rng)
    sender_id = event["user_id"]
    peer_id = (sender_id or 0) % 1000 // 6 * 6 + rng.randrange(6)
    return event | {
        "receiver_id": rng.choice([peer_id] * 5 + [None, sender_id, 999, 999])
    }


def _random_exports(rng: random.Random, extra_fields: list[str]) -> list[dict]:
    def random_cell(name: str) -> str:
        is_edge_case = rng.random() < 0.12
        if name == "time":
            return (
                rng.choice(EDGE_CASE_TIMESTAMPS)
                if is_edge_case
                else f"2022-07-{rng.randint(18, 23)} 10:00:00"
            )
        if name in ("action", "os", "build"):
            return rng.choice(
                ["view", "", r"\N", '"quoted', " padded ", "a\rb", r"a\tb", "\\\\N"]
            )
        return rng.choice(EDGE_CASE_NUMBERS) if is_edge_case else str(rng.randrange(40))

    bodies = [None, "", "\n", "time", "\r\n\r\nx", "time\n2022-07-18 10:00:00\r\r\n\r"]
    for _ in range(30):
        header = ["time", "user_id", "age", "gender", "os", *extra_fields]
        header = rng.sample(
            header + rng.choice([[], ["build"], ["user_id"]]), len(header)
        )
        lines = ["\t".join(map(random_cell, header)) for _ in range(25)]
        lines += ["", lines[0], lines[1] + "\t", "Error: the transfer broke off"]
        line_ending = rng.choice(["\n", "\r\n"])
        bodies.append(
            line_ending.join(["\t".join(header), *lines])
            + rng.choice(["", line_ending])
        )
    exports = [
        {"export_id": index - 3, "fetched_at": at("2022-07-21 12:00"), "body": body}
        for index, body in enumerate(bodies)
    ]
    return exports + exports[::3]


def _random_slice_load(rng: random.Random) -> dict:
    day = rng.choice(
        [date(2022, 5, 2), *(date(2022, 7, n) for n in (6, 12, 15, 20, 21))]
    )
    measures = (
        "views likes messages_received messages_sent users_received users_sent".split()
    )
    delay = timedelta(days=30 if day.day == 12 else 1, minutes=rng.randrange(3))
    return {
        "event_date": day,
        "dimension": rng.choice(["os", "gender", "age"]),
        "dimension_value": rng.choice(OS_VALUES),
        "loaded_at": at(str(day)) + delay,
        **{name: rng.choice([None, 0, 1, 2**40]) for name in measures},
    }


def _make_plans() -> list[dict]:
    week = date(2022, 7, 13), date(2022, 7, 19)
    plans = [
        *(
            (1, 2, *week),
            (1, 2, *week),
            (2, 1, *week),
            (1, 1, *week),
            (1, 9, *week),
            (9, 1, *week),
        ),
        (0, 3, date(1969, 1, 1), None),
        (4, 0, week[0], week[0]),
        (0, 3, week[1], week[0]),
        (0, 3, date(2030, 1, 1), None),
    ]
    columns = "control_group", "treatment_group", "start_date", "end_date"
    return [
        {"plan_id": plan_id, **dict(zip(columns, plan))}
        for plan_id, plan in enumerate(plans)
    ]


def _make_rules() -> list[dict]:
    rules = [
        (metric, detector, setting)
        for metric in ("likes", "ctr", "message_users", "CTR")
        for detector in ("threshold", "iqr", "sigma")
        for setting in (None, float("nan"), float("inf"), -0.5, 0.0, 0.5)
    ]
    columns = "metric", "detector", "setting"
    return [
        {"rule_id": rule_id, **dict(zip(columns, rule))}
        for rule_id, rule in enumerate(rules)
    ]


def _make_outbox_rows() -> list[dict]:
    queued_at = at("2022-07-21 19:00")
    return [
        {
            "channel": channel,
            "message_key": f"{metric}/2022-07-21 18:{minute}",
            "ts": queued_at,
        }
        for channel, metric in [
            ("alerts", "likes"),
            ("Alerts", "views"),
            ("alerts", "CTR"),
        ]
        * 2
        for minute in ("00", "15", "30", "45")
    ]
