"""Synthetic clickstream test data. All IDs and malformed text are fictional."""

import random

from shoptrail.functions.clock import DAY, HOUR

# Midnight UTC on Monday 2025-05-05. The model cutoff is one week later, and the incremental load's
# second batch starts after three weeks.
T0 = 1_746_403_200
LATE_OFFSET_S = 23 * DAY
YEAR_1 = -62_135_596_800
YEAR_9999 = 253_402_300_799


def at(*events: tuple) -> list[tuple]:
    """Build raw rows from ``user, session, seconds after T0, payload`` and an optional delay."""
    return [
        (
            user,
            session,
            None if offset_s is None else T0 + offset_s,
            payload,
            T0 + (offset_s or 0) + sum(delay),
        )
        for user, session, offset_s, payload, *delay in events
    ]


# One session per rule, kept small so that expected results can be computed by hand.
SAMPLE_VIEWS = at(
    *[("u1", "s1", 0, "page1"), ("U1", "S1", 0, "PAGE1")],
    *[("u1", "s1", 60, "page2"), ("u1", "s1", 90, "page3")],
    *[("u2", "s2", 0, "page4"), ("u2", "s2", 600, "page5")],
    ("u3", "s3", 0, "page6"),
    ("u4", "s4", 0, "page7"),
    *[("u5", "s5", 0, "page10"), ("u5", "s5", 30, "page8")],
    ("u6", "s6", 0, "page1"),
    *[("u7", "s7", 0, "home"), ("u7", "s7", 0, "page2")],
    *[("u8", "s8", 0, "page11"), ("u8", "s8", 1, "page0"), ("u8", "s8", 2, "page05")],
    *[("u8", "s8", 3, "page5.7"), ("u8", "s8", 4, "page5x"), ("u8", "s8", 5, "page")],
    *[
        ("u8", "s8", 6, "page5page7"),
        ("u8", "s8", 7, "page 5"),
        ("u8", "s8", 8, "xpage5"),
    ],
    *[("x9", "s9", 0, "page1"), ("u9", "t9", 0, "page1")],
    *[("u9", "s9", None, "page1"), (None, "s9", 0, "page1")],
    ("u10", "s1", 0, "page1"),
)
SAMPLE_PURCHASES = at(
    ("u1", "s1", 100, "a"),
    ("u2", "s2", 300, "B"),
    ("u3", "s3", DAY, "a"),
    ("u4", "s4", DAY - 1, "b"),
    *[("u5", "s5", 40, "a"), ("u5", "s5", 50, "b")],
    ("u6", "s6", 0, "a"),
    ("u7", "s7", 10, "c"),
    ("u8", "s8", 60, "a"),
    ("u11", "s11", 0, "a"),
    *[("u12", "s12", 0, "a"), ("u12", "s12", 0, "c")],
    ("v1", "s1", 0, "a"),
)

_EDGE_CASE_IDS = [
    *[
        "u20",
        "u20 ",
        "u20\t",
        'u21,"x"\\',
        "u22é",
        "u23\nx",
        "u23\r\ny",
        "u24￮",
        "u24😀",
    ],
    *[
        "u25".ljust(50, "x"),
        "u25".ljust(51, "x"),
        "u26".ljust(50, "😀"),
        "u27".ljust(51),
    ],
]
_EDGE_CASE_PAGES = [
    "page03",
    "page3.0",
    "page3 ",
    "page3\t",
    "page1page>|",
    "page2page".ljust(60, "z"),
]
_INVALID_PAGES = [
    None,
    "",
    " ",
    "basket",
    "page0",
    "page11",
    "zzz",
    "page99999999999",
    "page-3",
]


def generate_random_events(seed: int, sessions: int) -> tuple[list[tuple], list[tuple]]:
    """Generate four weeks of raw views and purchases, with gaps and delays at rule boundaries."""
    rng = random.Random(seed)
    gaps = [0, 1, 7, 59, 60, 61, 200, 1800, 1801, HOUR + 125, DAY - 1, DAY]
    delays = [0] * 12 + [-1, 60, HOUR, HOUR + 1, DAY, DAY + 1, 9 * DAY, LATE_OFFSET_S]
    pages = [f"page{number}" for number in (1, 1, 1, 2, 2, 2, 3, 3, 4, 5, 10)] * 8
    views, purchases = [], []
    for _ in range(sessions):
        user = rng.randrange(sessions // 2)
        session = rng.randrange(sessions * 2)
        session_key = f"u{100 + user}", f"s{100 + session}"
        offset_s = rng.randrange(28) * DAY - rng.choice([1, 100, HOUR, 9 * HOUR])
        for _ in range(rng.randint(1, 9)):
            offset_s += rng.choice(gaps + gaps[:7] * 2)
            feed, payloads = (
                (purchases, ["a", "b", "A", "B", "a", "b", "c", "ab", "", None])
                if rng.random() < 0.2
                else (views, pages + _EDGE_CASE_PAGES + _INVALID_PAGES)
            )
            payload = rng.choice(payloads)
            for _ in range(rng.choice([1, 1, 1, 1, 2, 3])):
                feed.extend(at((*session_key, offset_s, payload, rng.choice(delays))))
    return views, purchases


def _make_edge_case_events() -> tuple[list[tuple], list[tuple]]:
    views = at(
        *((user, "s20", 10, "page2") for user in _EDGE_CASE_IDS),
        *[("", "", 5, ""), (None, None, None, None), ("u1", None, 7, "page1")],
        # Late-arriving rows that change a journey's page, remove its only view, or follow its purchase.
        *[("u30", "s30", 0, "page5"), ("u30", "s30", 0, "page4", LATE_OFFSET_S)],
        *[("u31", "s31", 0, "page5"), ("u31", "s31", 0, "basket", LATE_OFFSET_S)],
        *[("u32", "s32", 0, "page5"), ("u32", "s32", 99, "page6", LATE_OFFSET_S)],
        # Deduplication keeps an invalid page over a late valid one, and a short page over a long one.
        *[("u33", "s33", 0, "basket"), ("u33", "s33", 0, "page1", LATE_OFFSET_S)],
        *[("u34", "s34", 0, _EDGE_CASE_PAGES[-1]), ("u34", "s34", 0, "page1")],
        # One user with views in two sessions in the same second, before a purchase in a third.
        *[("u35", "s36", 0, "page1"), ("u35", "s35", 0, "page9")],
    )
    purchases = at(
        *((user, "s20", 20, "a") for user in _EDGE_CASE_IDS),
        *((f"u{number}", f"s{number}", 50, "b") for number in range(30, 35)),
        *[
            ("u34", "s34", 50, "ab", LATE_OFFSET_S),
            ("u35", "s37", 9, "a"),
            ("u35", "s38", 9, "b"),
        ],
    )
    for number, epoch_s in enumerate(
        [-30, 0, 2**31, 4_102_444_800, YEAR_1 + 7 * DAY, YEAR_9999 - 99]
    ):
        session_key = f"u4{number}", f"s4{number}"
        views += [
            (*session_key, epoch_s, "page1", T0),
            (*session_key, epoch_s + 40, "page2", T0),
        ]
        purchases += [(*session_key, epoch_s + 99, "a", T0)]
    return views, purchases


def _make_csv_lines(rows: list[tuple], payload: str) -> list[tuple]:
    plain_lines = [
        ",".join("" if value is None else str(value) for value in row[:4])
        for row in rows
        if row[0] not in _EDGE_CASE_IDS
    ]
    malformed_lines = [
        *[
            "",
            "   ",
            "user,session,time,what",
            "user,session,time,what",
            "",
            ",",
            ",,,",
            "u1",
        ],
        *[
            f'"u50","s50","{T0}","{payload}"',
            f'"u5,0",s50,+{T0},{payload},"extra,one",',
        ],
        *[
            f'u50,"",{T0},{payload}',
            f"u50;s50;{T0};{payload}",
            f" u50,s50 ,{T0},{payload} ",
        ],
        *[f"#u50,s50,{T0},{payload}", f"u50é,s50,-5,{payload}", f"u50,s50,{T0}", '""'],
        *(
            f"u51,s51,{raw_time},{payload}"
            for raw_time in ("soon", "1.0", " 1", "1 ", "١", "1e3", 2**63)
        ),
    ]
    files = {
        "a.csv": ["u1,s1,1,the header looks like a record", *plain_lines[::2]],
        "_b +%20=é/[1].txt": ["header", *plain_lines[1::2]],
        ".damaged.csv.gz": malformed_lines,
        "only-header.csv": ["user,session,time,what"],
        "only-blanks.csv": ["", " "],
    }
    return [
        (file_name, line_number, line)
        for file_name, lines in files.items()
        for line_number, line in reversed(list(enumerate(lines, start=1)))
    ]


def _make_stored_browsing(views: list[tuple]) -> list[tuple]:
    existing_rows = [
        (user and user.upper(), session and session.upper(), epoch_s, "PAGE2")
        for user, session, epoch_s, *_ in views[::3]
        if epoch_s is None or epoch_s < T0 + 9 * DAY
    ]
    return [
        *existing_rows,
        *existing_rows[::4],
        *[("U1", "S1", T0, "PAGE1"), ("U1", "S1", T0, None), ("u1", "s1", T0, "page1")],
        *[("U1", "S1", T0 + 60, None), ("U1", "S1", T0 + 90, "PAGE3")],
        *[("U60", "S60", T0 - 40 * DAY, ""), ("U60", "S60", T0 - 40 * DAY, "A" * 51)],
        *[("U61", "S61", 400 * DAY, "PAGE1"), ("U61", "S61", 77, "PAGE1"), (None,) * 4],
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build the tables of a complete archive covering every kind of edge-case row."""
    (views, purchases), (edge_views, edge_purchases) = (
        generate_random_events(1, 240),
        _make_edge_case_events(),
    )
    views += SAMPLE_VIEWS + edge_views
    purchases += SAMPLE_PURCHASES + edge_purchases
    return {
        "page_views": views,
        "purchases": purchases,
        "view_csv_lines": _make_csv_lines(views, "page1"),
        "purchase_csv_lines": _make_csv_lines(purchases, "a"),
        "stored_browsing": _make_stored_browsing(views),
    }
