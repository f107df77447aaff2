"""A small synthetic dataset with ties, skewed keys, nulls, duplicates and boundary values for every rule."""

import random
from datetime import timedelta

from tests.documents import build_decision_list_pdf, build_listing_page
from tests.support import parse_timestamp, parse_date

MAX_BIGINT = 2**63 - 1
HOT_NUMBER = 20481357
NUMBERS = [
    0,
    5,
    7,
    15,
    50,
    51,
    105,
    121,
    1212,
    999,
    1000,
    -1,
    -1001,
    2048135,
    20481375,
    MAX_BIGINT,
    MAX_BIGINT - 1,
]
NUMBERS += range(30_000, 30_120)
DECISIONS = ["Approved"] * 8 + ["Refused"] * 6
DECISIONS += ["N/A", "", " ", "APPROVED", "refused", "Aproved", "Refusé", "\U0001f600"]
DECISIONS += [
    'a,"b"\\',
    "two\nlines",
    "two\r\nlines\r",
    '""',
    '"',
    "\\",
    "null",
    "#",
    "\ufeff",
    "～",
    "\t",
]
FILES = [
    f"L_{first}th_March_to_{first + 6}th_March_{year}.pdf"
    for year in (2023, 2024)
    for first in range(4, 20, 3)
]
FILES += [
    "28-December-to-3-January-2024.pdf",
    "30_December_2024_to_5_January_2025.pdf",
    "2 to 8 june 2024.pdf",
    "29_February_to_6_March_2025.pdf",
    "._hidden_1_to_7_May_2024.pdf",
    "_a:b [c] *%20.pdf",
    "backlog.pdf",
    "～.pdf",
    "\U0001f600.pdf",
]
PERIOD_STARTS = [
    parse_date("2023-12-25") + timedelta(days)
    for days in (0, 6, 7, 14, 14, 21, 35, 66, 70, 77, 366, 373, 700)
]
URLS = [f"https://office{number}.example/en/lists/" for number in (1, 1, 2, 3)]
# This time falls in the daylight saving time gap in New York.
NOW = "2024-03-10 02:30"


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_number() -> int:
        return HOT_NUMBER if rng.random() < 1 / 3 else choice(NUMBERS)

    def random_timestamp():
        hours = choice([0, 0, 1, 24, 240, 241, 719, 720, 721, 1440, -720, -1700])
        return parse_timestamp(NOW, hours=hours, microseconds=choice([0, 0, 1, -1]))

    def random_raw_number() -> str | None:
        text = str(random_number())
        edge_cases = [
            None,
            "",
            " \u3000",
            f"00{text}",
            f"\xa0{text}\r\n",
            f"\u200b{text}",
            f"{text}²",
            f"+{text}",
            text[1:],
        ]
        edge_cases += [
            "１٢𝟙",
            str(MAX_BIGINT + 1),
            "0" * 40 + "7",
            "1 2",
            text[::-1],
            text + "0",
            "1",
            "12",
            "30",
        ]
        return choice(edge_cases) if rng.random() < 0.4 else text

    def random_cells() -> list | None:
        edge_cases = [
            None,
            [],
            [random_raw_number()],
            [None, None],
            ["Application Number", "Decision"],
            [random_raw_number(), "x", "Decision late"],
        ]
        edge_cases += [
            [" ", random_raw_number(), "Refused"],
            [None, random_raw_number()],
        ]
        return (
            choice(edge_cases)
            if rng.random() < 0.15
            else [random_raw_number(), choice([*DECISIONS, None, " Refused\n"])]
        )

    def random_nested_cells(depth: int) -> list | None:
        if not depth:
            return random_cells()
        return (
            None
            if rng.random() < 0.1
            else [random_nested_cells(depth - 1) for _ in range(rng.randrange(4))]
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 5)
        return rng.sample(rows, len(rows))

    listings_by_file = {
        name: {
            random_number(): choice(DECISIONS) for _ in range(choice([1, 2, 30, 150]))
        }
        for name in FILES[2:]
    }
    for name in FILES[2:9]:
        listings_by_file[f"copy of {name}"] = listings_by_file[name]
        listings_by_file[f"revised {name}"] = {
            **dict(list(listings_by_file[name].items())[3:]),
            random_number(): "Refused",
        }
    register = []
    for name, listings in listings_by_file.items():
        default_start = choice(PERIOD_STARTS)
        for application_number, decision in listings.items():
            start = default_start if rng.random() < 0.8 else choice(PERIOD_STARTS)
            end = start + timedelta(choice([6] * 8 + [-1, 0, 31, 32, 366]))
            period = choice(
                [(start, end)] * 9 + [(None, None), (start, None), (None, end)]
            )
            register.append(
                (
                    len(register) * 7919 % 10007,
                    application_number,
                    decision,
                    name,
                    *period,
                    random_timestamp(),
                )
            )

    def random_page() -> str | None:
        prefixes = [
            "",
            "",
            "../",
            "/media/",
            "//files.example/",
            "https://mirror.example/a/./",
        ]
        hrefs = [
            choice(prefixes) + choice([*FILES, "x.PDF", "x.pdf?v=1", "a&amp;b.pdf"])
            for _ in range(rng.randrange(6))
        ]
        return choice([build_listing_page(*hrefs)] * 8 + [None, "", "<p>Moved</p>"])

    def random_status() -> int | None:
        return choice([200] * 7 + [399, 400, None])

    def random_body() -> bytes | None:
        valid_pdf = build_decision_list_pdf(
            *((abs(random_number()), choice(["Approved", "Refused"])) for _ in range(3))
        )
        return choice([valid_pdf] * 5 + [valid_pdf[:-30], b"", b"<html>", None])

    def random_request(request_id: int) -> tuple:
        requested_at = random_timestamp()
        delay = timedelta(hours=choice([0, 0, 1]), microseconds=choice([0, 1]))
        return (
            request_id,
            random_raw_number(),
            choice([1, 1, 1, 2, 3, 4, None]),
            requested_at,
            requested_at + delay,
        )

    def random_run(run_id: int) -> tuple:
        codes = choice(
            [
                (0, 0),
                (0, 1),
                (0, None),
                (1, None),
                (1, 0),
                (2, None),
                (2, 1),
                (None, None),
                (None, 0),
            ]
        )
        return run_id, choice(URLS), random_timestamp(), None, *codes

    file_urls = [
        base_url + name
        for base_url in (*URLS, "https://files.example/")
        for name in FILES
    ]
    positions = sorted(
        {
            (
                choice(FILES[:1] * 9 + FILES),
                choice([1, 2, 10]),
                choice([1, 2]),
                row % 60,
            )
            for row in range(500)
        }
    )
    return {
        "listing_pages": [
            (
                index * 37 % 101,
                choice(URLS),
                random_timestamp(),
                random_status(),
                random_page(),
            )
            for index in range(90)
        ],
        "file_responses": [
            (
                index,
                choice(file_urls),
                random_timestamp(),
                random_status(),
                random_body(),
            )
            for index in range(160)
        ],
        "held_files": [
            (name, choice([0, 9]), random_timestamp())
            for name in [*FILES[::2], "old/a.pdf", "a.PDF", ".pdf", "n.pdf"]
        ],
        "extracted_rows": with_duplicates(
            [(*position, random_cells()) for position in positions]
        ),
        "extracted_docs": [
            (
                index,
                choice(FILES[:12]),
                random_timestamp(),
                random_nested_cells(3),
                choice([None] * 4 + [""]),
            )
            for index in range(40)
        ],
        "decision_register": rng.sample(register, len(register)),
        "search_requests": with_duplicates(
            [random_request(index) for index in range(700)]
        ),
        "run_log": with_duplicates(
            [random_run(index * 31 % 97) for index in range(80)]
        ),
        "table_versions": [
            (
                n * 7,
                choice("aaabAc"),
                random_timestamp() - timedelta(choice([0, 7])),
                None,
            )
            for n in range(40)
        ],
        "version_files": with_duplicates(
            [(rng.randrange(45) * 7, rng.randrange(90)) for _ in range(120)]
        ),
        "data_files": [
            (
                index,
                "same/path",
                choice([0, None]),
                choice([random_timestamp()] * 5 + [None]),
            )
            for index in range(5, 100)
        ],
    }
