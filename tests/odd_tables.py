"""Small edge-case input tables with nulls, duplicates, ties and malformed text.

All data, including the deliberately corrupted lines and titles, is synthetic.
"""

import random
from datetime import UTC, datetime, timedelta

# The event and request timestamps span a daylight saving time transition in the test time zone.
START = datetime(2025, 3, 6, tzinfo=UTC)

USERS = [*range(1, 37), -3, 0, 100, 2**62, -(2**63)]
ISBNS = [
    *(f"{number:010d}" for number in range(18)),
    *(
        "080442957X",
        "080442957x",
        "0-8044-2957-X",
        "80442957X",
        "9780804429573",
        "9780804429574",
    ),
    *("", " ", "7", "0000000001 ", "ＩＳＢＮ", "𝔙", "0306406152\n", "X306406152"),
]
TITLES = [
    *(
        None,
        "",
        " ",
        "Unknown",
        "It",
        "it ",
        "The  Long   Road",
        "the long road",
        "a|b\r\nc\td",
    ),
    *('say "no"; or\\', "étude in twelve parts", "🌙" * 13, "￮", "w " * 3000),
]
AUTHORS = [
    None,
    "",
    "  ",
    "Ann Vey",
    " ANN  VEY",
    "A. Vey",
    "Örn Ek",
    "örn ek",
    "Bo\tLind",
]
YEARS = [
    None,
    "0",
    "1449",
    "1450",
    "1999",
    "2025",
    "2026",
    " 1999",
    "1999\n",
    "١٩٩٩",
    "n/a",
]
LOCATIONS = [
    None,
    "",
    ",",
    "nowhere",
    "a, b, Norra ",
    "a,NORRA",
    "a, b, ",
    "a,\tnorra",
    "x, Öst",
]
RAW_LINES = [
    *(
        None,
        "",
        "\r",
        ";;",
        '"User-ID";"ISBN";"Book-Rating"\r',
        "User-ID;ISBN;Book-Rating",
    ),
    *(
        '"1";"0a";"10"',
        "007;x;07\r",
        "1;x;5\r\r",
        "1;x;5\n",
        "1;x;11",
        "1;x;-1",
        "1;x;010",
    ),
    *(
        '1;"a;b";5',
        '1;"a""b";5',
        '1;"""";5',
        '1;"";5',
        '1;a"b;5',
        '1;"a"b;5',
        '"1";"x";"5',
    ),
    *(
        "1;x;5;",
        "1,x,5",
        " 1;x;5",
        "１;x;5",
        "1;x;５",
        "9" * 18 + ";x;0",
        "9" * 19 + ";x;0",
    ),
    *(
        '1;"a\nb";5',
        '1;"' + 'q""' * 20_000 + '";5',
        '1;"' + "q" * 100_000,
        "1; x ;5",
        "1;x;5",
    ),
]


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(7)

    def random_user_id():
        return 1 if rng.random() < 0.2 else rng.choice([*USERS, None])

    def random_isbn():
        return ISBNS[0] if rng.random() < 0.2 else rng.choice([*ISBNS, None])

    def random_rating():
        return rng.choice([None, -1, 0, 0, *range(1, 12)])

    def random_timestamp():
        return START + timedelta(
            hours=6 * rng.randrange(70), microseconds=rng.choice([0, 0, -1])
        )

    def add_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 10)

    def generate_factors(ids, extra_id):
        rows = []
        for model, rank in (("ubcf", 50), ("ibcf", 20)):
            shared_vectors = [
                [0.0] * rank,
                *([rng.randrange(5) / 4 for _ in range(rank)] for _ in "ab"),
            ]
            for entity_id in [*rng.sample(ids, len(ids) * 2 // 3), extra_id]:
                unique_vector = [rng.gauss(2.6, 2) / rank**0.5 for _ in range(rank)]
                rows.append(
                    (
                        entity_id,
                        model,
                        rng.choice(
                            [
                                *shared_vectors,
                                unique_vector,
                                unique_vector,
                                unique_vector,
                            ]
                        ),
                    )
                )
        return rows

    ratings = [(random_user_id(), random_isbn(), random_rating()) for _ in range(1100)]
    ratings += [(200 + i // 3, f"rare{i % 7}", 5) for i in range(16)]
    ratings += [
        (300, "alone", 9),
        (301, None, 4),
        (302, "unrated", 0),
        (302, "unset", None),
    ]
    books = [
        (
            isbn,
            rng.choice(TITLES),
            rng.choice(AUTHORS),
            rng.choice(YEARS),
            rng.choice(TITLES[:5]),
        )
        for isbn in [
            *rng.choices([*ISBNS, None], k=50),
            "new1",
            "new2",
            "new2",
            "unrated",
        ]
    ]
    event_types = [*["rate"] * 12, "remove", "remove", "RATE", None]
    events = [
        (
            event_id,
            rng.choice([random_user_id(), random_user_id(), 200, 400]),
            rng.choice([random_isbn(), random_isbn(), "rare1", "new1"]),
            random_rating(),
            rng.choice(event_types),
            random_timestamp() if rng.random() < 0.95 else None,
            random_timestamp(),
        )
        for event_id in range(-5, 500)
    ]
    models = ["ubcf", "ibcf", "ubcf", "ibcf", "IBCF", None]
    requests = [
        (
            request_id,
            rng.choice([random_user_id(), random_user_id(), 400]),
            rng.choice(models),
            random_timestamp(),
        )
        for request_id in range(90)
    ]
    users = [
        (
            random_user_id(),
            rng.choice(LOCATIONS),
            rng.choice([None, -1, 4, 5, 37, 109, 110]),
        )
        for _ in range(60)
    ]
    return {
        "book_ratings": add_duplicates(ratings),
        "filtered_ratings": add_duplicates(
            [row[:2] for row in ratings[::3]] + [(999, "elsewhere")]
        ),
        "book_users": add_duplicates([*users, (500, None, None)]),
        "books": add_duplicates([*books, (None,), ("blank",)]),
        "rating_dump": [
            (line_number, "odd.csv", line)
            for line_number, line in enumerate(RAW_LINES * 2)
        ],
        "rating_events": add_duplicates(events),
        "rec_requests": add_duplicates([*requests, (90, 1, "ibcf", None)]),
        "user_factors": generate_factors(USERS, 777),
        "book_factors": generate_factors(ISBNS, "modelled only"),
    }
