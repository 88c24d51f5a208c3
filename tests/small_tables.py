"""Synthetic logs for five users, small enough to compute expected results by hand."""

REGULAR = 1
SILENT = 2
AUTHOR_ONLY = 3
TRIED_ONCE = 4
UNREGISTERED = 5

SMALL_LOGS = dict(
    register_log=[
        (REGULAR, 2, 1, 50),
        (REGULAR, 6, 0, 51),
        (SILENT, 9, 11, 50),
        (AUTHOR_ONLY, 3, 0, None),
        (TRIED_ONCE, 2, 0, 52),
    ],
    launch_log=[(REGULAR, day) for day in (9, 2, 7, 7, 12)] + [(TRIED_ONCE, 2)],
    video_log=[(REGULAR, 6), (REGULAR, 8), (AUTHOR_ONLY, 4)],
    activity_log=[
        (REGULAR, 3, 0, 900, AUTHOR_ONLY, 0),
        (REGULAR, 9, 1, 100, AUTHOR_ONLY, 0),
        (REGULAR, 9, 1, 100, AUTHOR_ONLY, 5),
        (UNREGISTERED, 8, 2, 200, REGULAR, 1),
        (UNREGISTERED, 12, 2, 100, AUTHOR_ONLY, 1),
    ],
)
