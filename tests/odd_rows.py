"""Small random tables with nulls, ties, duplicates and skewed keys. All values, names and emails are synthetic."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

from tests.support import append_parquet_file

NAN = float("nan")
START = dt.datetime(2023, 3, 12, 1, 55)
CLASSES = ["12", "at", "friend", "go", "i", "my", "school", "you"]


def write_tables(data_dir: Path, seed: int = 0) -> str:
    """Write all input tables to ``data_dir`` and return its path."""
    logs = {
        factory.__name__: factory(seed)
        for factory in (hand_frames, game_events, kiosk_requests, conversations)
    }
    documents = [
        {"doc_id": doc_id, "text": turn["text"]}
        for doc_id, turn in enumerate(logs["conversations"], -9)
    ]
    for name, rows in {
        **make_retail_tables(seed),
        **make_marketplace_tables(seed),
        **logs,
        "documents": documents,
    }.items():
        append_parquet_file(data_dir, name, rows)
    return str(data_dir)


def split_into_arrival_batches(
    rows: list[dict], time_col: str, num_batches: int, seed: int = 0
) -> list[list[dict]]:
    """Split rows into batches in event-time order, with a few rows arriving one or more batches late.

    The second batch never contains late rows, so streams are also tested on a follow-up batch without late data.
    """
    rng = random.Random(seed)
    sorted_rows = sorted(rows, key=lambda row: row[time_col])
    batches = [[] for _ in range(num_batches)]
    for index, row in enumerate(sorted_rows):
        on_time_batch = index * num_batches // len(sorted_rows)
        batches[
            (
                rng.randint(max(on_time_batch, 2), num_batches - 1)
                if rng.random() < 0.02
                else on_time_batch
            )
        ].append(row)
    return batches


def make_retail_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    weeks = [
        dt.date(2020, 12, 18) + dt.timedelta(days=days)
        for days in (0, 7, 14, 16, 21, 28)
    ]
    flags = [
        "TRUE",
        " true ",
        "False",
        "1",
        "0",
        "-3",
        "+00",
        "1.0",
        '1\n"2",',
        "\r1",
        "",
        None,
    ]
    sales = [
        {
            "store": rng.choice([1, 1, 1, 2, 3, 4, 5, 9, None]),
            "dept": rng.choice([1, 2, 3, None]),
            "week_date": rng.choice(weeks),
            "weekly_sales": rng.choice(
                [None, NAN, -5.25, 10.0, round(rng.uniform(0, 900), 2)]
            ),
            "is_holiday": rng.choice(flags),
            "data_split": rng.choice(["train", "train", "train", "test", "Train", ""]),
        }
        for _ in range(150)
    ]
    features = [
        {"store": store, "week_date": week, "is_holiday": rng.choice(flags)}
        | {
            name: rng.choice([None, NAN, rng.random()])
            for name in ("temperature", "fuel_price", "cpi", "unemployment")
        }
        | {
            f"markdown{i}": rng.choice([None, None, NAN, 5.0, -5.0])
            for i in range(1, 6)
        }
        for store in (1, 2, 3, 4, 9)
        for week in rng.sample(weeks, 5)
    ]
    store_specs = [("A", 80_000), ("a", 80_001), (None, 0), ("A", 300_001), ("B", None)]
    stores = [
        {"store": i, "store_type": store_type, "store_size": size}
        for i, (store_type, size) in enumerate(store_specs, start=1)
    ]
    return {
        "dept_sales": _with_duplicates(rng, sales),
        "stores": stores,
        "store_features": _with_duplicates(rng, features),
    }


def make_marketplace_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def random_timestamp() -> dt.datetime:
        return dt.datetime(2021, 11, 25) + dt.timedelta(hours=12 * rng.randrange(30))

    def random_timestamp_string() -> str | None:
        malformed = [
            "",
            " 2021-12-01 00:00:00",
            "01/12/2021 00:00:00",
            "2021-02-30 00:00:00",
            "2021-12-01",
            None,
        ]
        return rng.choice(malformed) if rng.random() < 0.15 else str(random_timestamp())

    def random_float() -> float | None:
        return rng.choice([None, NAN, 1.0, 3.0, rng.uniform(1, 50)])

    states = ["QB", "QD", "qb", "É", None]
    order_ids = [f"o{i}" for i in range(70)]
    time_fields = [
        "approved_at",
        "delivered_carrier_date",
        "delivered_customer_date",
        "estimated_delivery_date",
    ]
    orders = [
        {
            "order_id": order_id,
            "customer_id": f"c{order_id}",
            "order_status": rng.choice(
                ["delivered"] * 8 + ["Delivered", "canceled", None]
            ),
            "order_purchase_timestamp": random_timestamp(),
            "customer_zip_code_prefix": rng.choice([1, 2, 3, 8, None]),
            "customer_state": rng.choice(states),
        }
        | {f"order_{name}": random_timestamp_string() for name in time_fields}
        for order_id in order_ids[:65]
    ]
    lines = [
        {
            "order_id": rng.choice(
                [order_ids[0], rng.choice(order_ids), rng.choice(order_ids)]
            ),
            "order_item_id": i,
            "product_id": rng.choice(["p0", "p1", "p2", "p3", "gone", None]),
            "seller_id": rng.choice(["s0", "s0", "s0", "s1", "s2", "gone", None]),
            "shipping_limit_date": rng.choice(
                [random_timestamp(), random_timestamp(), None]
            ),
            "price": random_float(),
            "freight_value": random_float(),
        }
        for i in range(170)
    ]
    reviews = [
        {
            "review_id": review_id,
            "order_id": order_id,
            "review_score": rng.choice([1, 2, 3, 5, None]),
            "review_creation_date": random_timestamp(),
        }
        for order_id in order_ids
        for review_id in rng.sample(["r1", "r2", "r3"], rng.randrange(3))
    ]
    size_fields = ["weight_g", "length_cm", "height_cm", "width_cm"]
    return {
        "shop_orders": orders,
        "order_lines": _with_duplicates(rng, lines),
        "order_reviews": _with_duplicates(rng, reviews),
        "sellers": [
            {
                "seller_id": f"s{i}",
                "seller_zip_code_prefix": prefix,
                "seller_state": state,
            }
            for i, (prefix, state) in enumerate([(1, "QB"), (8, "QD"), (2, None)])
        ],
        "products": [
            {"product_id": f"p{i}", "product_category_name": name}
            | {f"product_{s}": random_float() for s in size_fields}
            for i, name in enumerate(["toys", "Toys", "", None])
        ],
        "geo_points": [
            {
                "geolocation_zip_code_prefix": prefix,
                "geolocation_lat": random_float(),
                "geolocation_lng": random_float(),
            }
            for prefix in [1, 2, 3, None] * 4
        ],
    }


def hand_frames(seed: int = 0, count: int = 1200) -> list[dict]:
    """Generate hand frames. Camera 1 has the most frames and frequent start presses; camera 2 never presses flush."""
    rng, frames, signs = random.Random(seed), [], {}
    for i in range(count):
        camera = rng.choice([1, 1, 1, 2, 2, 3]) if i else 4
        if camera not in signs or rng.random() < 0.1:
            signs[camera] = rng.choice([0, 3, 4, 7])
        points = [
            {axis: rng.randrange(-64, 64) / 64 for axis in "xyz"} for _ in range(21)
        ]
        scores = [
            0.5 if class_id in (signs[camera], 7) else 0.0 for class_id in range(8)
        ]
        invalid_points = [
            None,
            [],
            points[:20],
            [*points[:20], None],
            [*points[:20], {"x": 0.0, "y": NAN, "z": 0.0}],
        ]
        invalid_scores = [
            None,
            [],
            [*scores, 0.0],
            [None, *scores[1:]],
            [NAN, *scores[1:]],
        ]
        key_weights = {
            1: [25, 4, 2, 69],
            2: [4, 2, 0, 94],
            3: [4, 10, 3, 83],
            4: [0, 0, 0, 1],
        }[camera]
        frames.append(
            {
                "frame_id": i if i % 2 else count * 2 - i,
                "camera_id": camera,
                "captured_at": START + dt.timedelta(seconds=i // 3),
                "landmarks": (
                    rng.choice(invalid_points) if rng.random() < 0.008 else points
                ),
                "scores": rng.choice(invalid_scores) if rng.random() < 0.08 else scores,
                "gesture": rng.choice(["go", "12", "", "_a/b %41.", None]),
                "key_press": rng.choices(["start", "undo", "flush", None], key_weights)[
                    0
                ],
            }
        )
    return _with_duplicates(rng, frames)


def game_events(seed: int = 0, count: int = 600) -> list[dict]:
    rng, events = random.Random(seed), []
    type_weights = {
        "login": 3,
        "disconnect": 2,
        "start": 1,
        "answer": 14,
        "join": 3,
        "ready": 3,
        "score": 2,
        "leave": 3,
    }
    type_weights |= {"reset": 2, "started": 1}
    for i in range(count):
        event_type = rng.choices(list(type_weights), list(type_weights.values()))[0]
        raw_names = [
            "ann",
            " Ann\N{NO-BREAK SPACE}",
            "ÉVA",
            "éva",
            "a n",
            "",
            " \t",
            None,
        ]
        events.append(
            {
                "event_id": i if i % 2 else count * 2 - i,
                "event_ts": START + dt.timedelta(seconds=5 * (i // 4)),
                "event_type": event_type,
                "player": rng.choice(
                    raw_names
                    if event_type in ("login", "disconnect")
                    else ["ann"] * 4 + ["Ann", "", None]
                ),
                "room": rng.choice(["hall", "hall", "Hall", "", None]),
                "word": rng.choice(["Été"] * 9 + [None]),
                "guess": rng.choice(
                    ["été", "ÉTÉ\n", "\N{EM SPACE}Été", "été", "ete", None]
                ),
                "score": rng.choice([None, -10, 0, 10, 10, 2**40]),
            }
        )
    return _with_duplicates(rng, events)


def kiosk_requests(seed: int = 0, count: int = 400) -> list[dict]:
    rng, requests = random.Random(seed), []
    request_ids = [i if i % 2 else count * 2 - i for i in range(count)]
    request_types = rng.choices(
        ["register", "enrol", "scan", "log", "delete"], [4, 5, 3, 4, 3], k=count
    )
    registration_indices = [
        i for i, request_type in enumerate(request_types) if request_type == "register"
    ]
    names = ["Ann", "Ann", "Ann", "Bo", "", "unknown", None]
    for i, request_type in enumerate(request_types):
        nearby_ids = [
            request_ids[j] for j in registration_indices if i - 25 < j < i + 5
        ]
        faces = [
            {
                "name": rng.choice(names),
                "prob": rng.choice([0.85, 0.99, 0.84, NAN, None]),
            }
            for _ in range(3)
        ]
        payload = {
            "register": {
                "user_name": rng.choice([*names, f"Only {i}", f"Only {i}"]),
                "email": rng.choice(
                    [
                        "a@example.test",
                        "a@example.test",
                        "A@example.test",
                        "",
                        None,
                        f"{i}@test",
                    ]
                ),
            },
            "enrol": {
                "image": rng.choice(
                    [rng.randbytes(64)] * 6 + [rng.randbytes(63), b"", None]
                )
            },
            "scan": {
                "faces": rng.choice([faces, faces, faces, [None, *faces], [], None])
            },
            "log": {
                "log_type": rng.choice(["IN", "IN", "OUT", "in", "OUT ", "", None])
            },
            "delete": {},
        }[request_type]
        user_id = (
            rng.choice([*nearby_ids, *nearby_ids, -1, None])
            if request_type in ("enrol", "log", "delete")
            else None
        )
        requested_at = START + dt.timedelta(seconds=40.25 * (i // 3))
        common = {
            "request_id": request_ids[i],
            "requested_at": requested_at,
            "request_type": request_type,
            "user_id": user_id,
        }
        requests.append(common | payload)
    return _with_duplicates(rng, requests)


def conversations(seed: int = 0) -> list[dict]:
    rng = random.Random(seed)
    words = [
        "Natural",
        "SELECTION",
        "hello",
        "hello",
        "électiön",
        'say "hi"\\',
        "\n",
        "\N{IDEOGRAPHIC SPACE}",
        "fix:",
    ]
    edge_case_texts = ["", " \t", None, " ".join(f"w{i % 50}" for i in range(70))]
    turns = [
        {
            "conv_id": rng.choice([0, 0, 1, 2, 3]),
            "turn": rng.choice([0, 1, 2, 3, None]),
            "role": rng.choice(
                ["user", "user", "assistant", "assistant", "User", None]
            ),
            "text": (
                rng.choice(edge_case_texts)
                if rng.random() < 0.3
                else " ".join(rng.choices(words, k=3))
            ),
        }
        for _ in range(70)
    ]
    return _with_duplicates(rng, turns)


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(all_rows)
    return all_rows
