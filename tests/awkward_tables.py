"""Small synthetic input tables covering edge cases."""

import random
from datetime import datetime, timedelta

from tests.support import FEATURES

NAN, INF = float("nan"), float("inf")
LARGE_ID = 2**40

# Synthetic log lines, most of them deliberately malformed: (log, text, expected status).
LINES = [
    ("launch", "1\t12", "ok"),
    ("launch", "1\t12", "ok"),
    ("launch", "7\t11\r", "ok"),
    ("launch", "0" * 40 + "8\t018", "ok"),
    ("launch", "4294967295\t255", "ok"),
    ("video", "2\t16", "ok"),
    ("video", "90\t0", "ok"),
    ("register", "9\t2\t1\t65535", "ok"),
    ("register", "9\t2\t0\t7", "ok"),
    ("register", "1\t2\t0\t10", "ok"),
    ("register", "2\t3\t1\t3", "ok"),
    ("register", "3\t20\t0\t0", "ok"),
    ("register", "6\t1\t5\t5", "ok"),
    ("register", "91\t31\t0\t0", "ok"),
    ("activity", "7\t25\t255\t4294967295\t0\t9", "ok"),
    ("launch", "4294967296\t1", "out_of_range"),
    ("launch", "1\t256", "out_of_range"),
    ("launch", "9" * 60 + "\t1", "out_of_range"),
    ("register", "1\t1\t1\t65536", "out_of_range"),
    ("activity", "1\t1\t256\t1\t1\t1", "out_of_range"),
    ("launch", "user_id\tlaunch_day", "not_a_number"),
    ("launch", "1\t", "not_a_number"),
    ("launch", "\t", "not_a_number"),
    ("launch", "1\t2\r\r", "not_a_number"),
    ("launch", "1\t2\n", "not_a_number"),
    ("launch", "1\t2\r\n", "not_a_number"),
    ("launch", "+1\t2", "not_a_number"),
    ("launch", "-1\t2", "not_a_number"),
    ("launch", "1.0\t2", "not_a_number"),
    ("launch", " 1\t2", "not_a_number"),
    ("launch", '"1"\t2', "not_a_number"),
    ("launch", "\ufeff1\t2", "not_a_number"),
    ("launch", "\uff11\t\uff12", "not_a_number"),
    ("launch", "99999999999\tx", "not_a_number"),
    ("launch", None, "field_count"),
    ("launch", "", "field_count"),
    ("launch", "\r", "field_count"),
    ("launch", "1,2", "field_count"),
    ("launch", "1\t2\t", "field_count"),
    ("activity", "1\t2\t3\t4\t5\t0" * 10_000, "field_count"),
    ("Launch", "1\t2", "unknown_log"),
    ("crash", None, "unknown_log"),
]


def build_edge_case_tables():
    rng = random.Random(7)
    return {
        **_logs(rng),
        "raw_lines": _raw_lines(),
        "model_examples": _examples(rng),
        "prior_scores": _scores(rng),
        "feature_catalog": _catalog(),
        "events": _events(rng),
    }


def _logs(rng):
    """Build logs with handwritten edge cases, plus low-cardinality data (users 100-129) for ties.

    There are no registrations on day 1, 9 or 30, launches on day 23, actions on days 29-30, or
    videos before day 10 or on day 16, so logs end before their snapshots and one slice is empty.
    """
    register = [
        (1, 2, 0, 10),
        (1, 2, 0, 10),
        (2, 3, None, 1),
        (2, 3, 1, None),
        (2, 3, 1, 4),
        (2, 20, 0, 0),
        (3, 2, 99, None),
        (4, None, 1, 10),
        (4, 0, 1, 10),
        (5, 31, 1, 10),
        (6, 17, 11, 70000),
        (7, 4, -3, 10),
        (8, 5, 2**20, -1),
        (LARGE_ID, 8, 2, 10),
        (-5, 8, None, None),
    ]
    launch = (
        [(1, 2)]
        + [(2, 3)] * 2
        + [(3, day) for day in (2, 4, 6, 8, 10) for _ in range(3)]
        + [
            (6, day)
            for day, n in {17: 1, 18: 1, 19: 4, 20: 4, 22: 7}.items()
            for _ in range(n)
        ]
        + [(LARGE_ID, 30)] * 5
        + [(9, 12), (7, None), (7, 255), (-5, 9), (-5, -1)]
    )
    video = [(1, 10), (1, 10), (1, 15), (7, 14), (7, 30), (8, 28)]
    activity = [
        (1, 2, None, None, None, None),
        (2, 9, 7, None, 1, 9),
        (2, 9, 0, 5, None, 0),
        (3, 15, 1, 5, 7, 4),
        (3, 28, 1, 5, 8, 5),
        (3, 28, 1, LARGE_ID, 3, 1),
        (8, 28, 2, -4, 8, 1),
        (10, None, 0, 1, 1, 0),
    ]
    users = range(100, 130)

    def random_day(*excluded_days):
        return rng.choice(
            [None, 0, 31, *(d for d in range(1, 31) if d not in excluded_days)]
        )

    for user in users:
        register_types = [None, 0, 0, 1, 2, 5]
        devices = [None, 10, 10, 10, 11, 12, user]
        register += [
            (
                user,
                random_day(1, 9, 30),
                rng.choice(register_types),
                rng.choice(devices),
            )
        ]
        launch += [
            (user, random_day(23))
            for _ in range(rng.choice([0, 1, 2, 3, 4, 5, 20, 60]))
        ]
        video += [
            (user, random_day(*range(10), 16))
            for _ in range(rng.choice([0, 0, 1, 4, 25]))
        ]
        for _ in range(rng.choice([0, 1, 3, 10, 40, 400])):
            page = rng.choice([None, 7, 0, *range(5)])
            action = rng.choice([None, 9, 0, *range(6)])
            video_id = rng.choice([None, *range(12)])
            author = rng.choice([None, 999, *users[:14]])
            row = (user, random_day(29, 30), page, video_id, author, action)
            activity += [row] * rng.choice([1, 1, 3])
    logs = dict(
        register_log=register, launch_log=launch, video_log=video, activity_log=activity
    )
    return {name: rng.sample(rows, len(rows)) for name, rows in logs.items()}


def _raw_lines():
    lines = [
        (f"{log}.txt", line_no, log, text)
        for line_no, (log, text, _) in enumerate(LINES, 1)
    ]
    return lines + lines[::2]


def _examples(rng):
    """Build examples: f01 leaks the label, f02 is constant, f03 all null, f04 constant or null."""
    rows = []
    for snapshot in (1, 2, 3, 4):
        for user in [-3, LARGE_ID, *range(12 * snapshot)]:
            label = (
                None if snapshot == 4 else rng.choice([0, 0, 0, 0, 1, 1, 1, None, 2])
            )
            signal = float(label == 1)
            edge_case_features = [signal, 0.1, None, rng.choice([None, 1.0])]
            noisy_features = [
                (
                    rng.choice([None, NAN, INF, -INF])
                    if rng.random() < 0.1
                    else round(rng.gauss(signal * (index % 3 - 1), 1), 1)
                )
                for index in range(len(FEATURES) - len(edge_case_features))
            ]
            rows.append((user, snapshot, *edge_case_features, *noisy_features, label))
    return rng.sample(rows, len(rows))


def _scores(rng):
    edge_cases = [None, NAN, INF, -0.1, 1.5, 0.0, -0.0, 1.0, 0.5, 0.5, 0.25, 1e-9]
    rows = [
        (
            user,
            snapshot,
            fold,
            rng.choice(edge_cases) if rng.random() < 0.5 else rng.random(),
        )
        for snapshot in (2, 3)
        for user in [LARGE_ID, *range(40)]
        for fold in range(5)
        if rng.random() < 0.9
    ]
    rows += [
        (77, 3, 0, None),
        (78, 3, 7, 0.5),
        *((user, 1, 9 + user, 0.3) for user in range(4)),
    ]
    return rows + rows[::9]


def _catalog():
    return [
        ("f01", 1, 0.01, 0.05),
        ("f02", 1, -0.01, 0.0),
        ("f03", 7, 0.5, 0.0),
        ("f05", 0, 0.5, 0.0),
        ("f06", None, 0.5, 0.0),
        ("f07", 3, 0.0099, 0.0),
        ("f08", 3, 0.5, 0.0501),
        ("f09", 3, NAN, 0.0),
        ("f10", 3, 0.5, NAN),
        ("f11", 3, None, None),
        ("f12", 9, 0.3, 0.01),
        ("F13", 9, 0.3, 0.01),
        ("f14 ", 9, 0.3, 0.01),
        ("label", 9, 1.0, 0.0),
        ("gone", 0, 0.0, 1.0),
    ]


def _events(rng):
    start = datetime(2024, 1, 1)
    epsilon = timedelta(microseconds=1)
    boundaries = [
        start - epsilon,
        start,
        start + timedelta(9) - epsilon,
        start + timedelta(9),
    ]
    rows = [(0, ts, 1) for ts in boundaries] + [
        (1, None, 2),
        (2, start + timedelta(29), None),
    ]
    return rows + [
        (
            rng.randrange(50),
            start + timedelta(rng.uniform(-2, 28)),
            rng.randrange(3, 20),
        )
        for _ in range(90)
    ]
