"""Small synthetic test feeds with frequent ties, hot keys, nulls and out-of-range values."""

import json
import math
import random

from tests.support import at, make_event

TERMINAL = (-73.875, 40.765625)
INVALID_POINTS = [
    (None, None),
    (math.nan, 40.7),
    (-73.9, math.inf),
    (0.0, 0.0),
    (40.7, -73.9),
    (-3e30, 1e20),
]
BOUNDARY_POINTS = [
    (-74.25, 40.5),
    (-73.625, 41.0),
    (-74.25, 40.765625),
    (-73.625, 40.763671875),
    (-73.62499, 40.7),
]
TOKENS = [
    None,
    "",
    "a",
    "A",
    " a",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f695",
    "x\ty",
    *["hot"] * 8,
    *"bcdefghijklm",
]


def _random_point(rng: random.Random) -> tuple:
    """Return a random point, skewed toward one hotspot and a surrounding grid that produces many distance ties."""
    lon, lat = TERMINAL
    return rng.choices(
        [
            TERMINAL,
            (lon + rng.randint(-3, 3) / 1024, lat + rng.randint(-3, 3) / 2048),
            (rng.gauss(lon, 0.02), rng.gauss(lat, 0.02)),
            rng.choice(BOUNDARY_POINTS),
            rng.choice(INVALID_POINTS),
        ],
        weights=[30, 40, 20, 5, 5],
    )[0]


def _generate_ride_events(rng: random.Random) -> list[dict]:
    events = []
    for i in range(900):
        ride_id = rng.choice([i, i, i, -7])
        taxi_id = rng.choice([0, rng.randrange(60), rng.randrange(60)])
        start = rng.choices(
            [0, rng.randint(-15, 15), rng.uniform(-200, 200), -3e7],
            weights=[20, 55, 24, 1],
        )[0]
        end = start + rng.choice(
            [0, -2, 1440, 1441, *[rng.randint(1, 20)] * 12, rng.uniform(1, 30)]
        )
        origin = _random_point(rng)
        destination = _random_point(rng)
        for is_start in (True, False):
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
                times = [
                    rng.choices([time, None], weights=[30, 1])[0]
                    for time in (start, end)
                ]
                delay = rng.choice([0, 0, 0, 0, 1, -1, 6, 120, 121, rng.uniform(0, 20)])
                arrival_time = max(start if is_start else end, -200) + delay
                reported_destination = rng.choices(
                    [destination, _random_point(rng)], weights=[9, 1]
                )[0]
                events.append(
                    make_event(
                        ride_id,
                        is_start,
                        *times,
                        origin,
                        reported_destination,
                        taxi_id,
                        arrival_time,
                    )
                )
    return events


def _generate_ride_line(rng: random.Random, event: dict) -> str:
    ride_id, taxi_id, is_start, *times = list(event.values())[:5]
    fields = [str(abs(ride_id)), str(taxi_id), "START" if is_start else "END"]
    fields += [f"{time:%Y-%m-%d %H:%M:%S}" if time else "" for time in times]
    fields += [
        "" if value is None else f"{value:.6f}" for value in list(event.values())[5:9]
    ]
    if rng.random() < 0.1:
        fields[rng.randrange(9)] = rng.choice(
            ["", " 1", '"1"', "1,2", "start", "2023-02-29 00:00:00", "1e3", "٣"]
        )
    return ",".join(fields)


def _generate_payload(rng: random.Random, event: dict) -> bytes | None:
    times_ms = {
        name: event[name] and int(event[name].timestamp() * 1000)
        for name in ("start_time", "end_time")
    }
    body = {
        name: None if value != value or value == math.inf else value
        for name, value in event.items()
    }
    body |= times_ms | {"arrived_at": {"ride_id": "unrelated"}}
    if rng.random() < 0.05:
        body[rng.choice(list(body))] = rng.choice([None, "1", 1.5, True, [], ""])
    payload = json.dumps(body).encode()
    return rng.choices(
        [payload, payload[:-1], payload + b"{}", b"[" + payload + b"]", b"", None],
        weights=[95, 1, 1, 1, 1, 1],
    )[0]


def generate_edge_case_feeds() -> dict[str, list]:
    rng = random.Random(7)
    events = _generate_ride_events(rng)

    def random_query_time():
        return at(
            rng.choice(
                [0, rng.randint(-20, 40), rng.randint(-20, 40), rng.uniform(-250, 250)]
            )
        )

    def random_arrival_time():
        return at(
            seconds=rng.choice([5 * rng.randint(-40, 40), rng.uniform(-200, 200)])
        )

    def random_text_line():
        words = [rng.choice(TOKENS) or "" for _ in range(rng.randint(0, 8))]
        return rng.choices([" ".join(words), "  ", None], weights=[20, 1, 1])[0]

    amounts = [None, 0, 2**31 - 1, 2**31 - 1, -(2**31), *range(-40, 40)]
    sequence_numbers = rng.sample(range(-500, 500), 598) + [-(2**63), 2**63 - 1]
    return {
        "ride_events": events,
        "ride_lines": [
            (
                n,
                rng.choice(["a.csv.gz", "a.csv.gz", "b 1+2%.csv.gz", "ç.csv.gz"]),
                _generate_ride_line(rng, event),
            )
            for n, event in enumerate(events)
        ],
        "ride_messages": [
            (n % 2, n, event["arrived_at"], None, _generate_payload(rng, event))
            for n, event in enumerate(events)
        ],
        "query_lines": [
            (-n, random_query_time(), "{}, {}".format(*_random_point(rng)))
            for n in range(40)
        ]
        + [(1, at(9999), "1,2")],
        "point_queries": [
            (-n, random_query_time(), *_random_point(rng)) for n in range(300)
        ]
        + [(1, at(9999), *TERMINAL)],
        "text_lines": [
            (n, random_arrival_time(), random_text_line()) for n in range(400)
        ],
        "keyed_pairs": [
            (seq, random_arrival_time(), rng.choice(TOKENS), rng.choice(amounts))
            for seq in sequence_numbers
        ],
        "control_items": [
            (seq, random_arrival_time(), rng.choice(TOKENS[:-4]))
            for seq in rng.sample(range(500), 60)
        ],
        "data_items": [
            (seq, random_arrival_time(), rng.choice(TOKENS))
            for seq in rng.sample(range(500), 400)
        ],
    }
