"""Generate a small snapshot of edge cases: nulls, duplicates, ties, hot keys and adversarial text.

All reviews, banks and deliberately corrupted files here are synthetic test data.
"""

import csv
import io
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starsift.sources.snapshot import TABLES, table_path

THUMBS_UP = "\N{THUMBS UP SIGN}"
WORDS = (
    *"app APP apps good happy easy use slow transfer transfers login log-in crash crashes".split(),
    *"the not ok a I others other don't cannot Gonna wannabe ads very fee c++ 24/7 a.b".split(),
    *"mississippi banana bananas support supported payment pay update updates \\E \\".split(),
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}s",
    "\N{KELVIN SIGN}een",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "\N{CYRILLIC CAPITAL LETTER ZHE}",
    THUMBS_UP,
    '"quoted"',
)
SEPARATORS = (
    *[" "] * 12,
    *(", ", "  ", "\t", "\n", "\r\n", "\r", "\x1c", "\x85"),
    *(
        "\N{NO-BREAK SPACE}",
        "\N{ZERO WIDTH SPACE}",
        "\N{LINE SEPARATOR}",
        "\N{IDEOGRAPHIC SPACE}",
    ),
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "N/A",
    "null",
    " null ",
    "\n",
    '"',
    '""',
    "\\",
    "#x",
    THUMBS_UP * 81,
)
BANKS = ("Alder", "Birch", "Cedar, Ltd", "Alder ", "O'Dell", "B" * 51)
EDGE_CASE_BANKS = (None, "", "alder", "NA", "Nowhere")
EDGE_CASE_IDS = (
    None,
    "",
    "N/A",
    "r1 ",
    "R1",
    "it's",
    "x" * 100,
    "x" * 101,
    THUMBS_UP * 100,
    THUMBS_UP * 101,
)
EDGE_CASE_DATES = (
    *(
        None,
        "",
        "N/A",
        "2024-02-30",
        "2024-2-3",
        "2024-02-03\n",
        " 2024-02-03",
        "2024-02-03x",
    ),
    *(
        "2024-02-03T",
        "2024-02-29 any\nthing",
        "0000-01-01",
        "1500-03-01",
        "9999-12-31",
        "20240203",
    ),
)
LABELS = ("POSITIVE", "POSITIVE", "NEGATIVE", "NEGATIVE", "NEUTRAL")
EDGE_CASE_LABELS = (None, "", "positive", "VERY POSITIVE", THUMBS_UP * 10)
EDGE_CASE_SCORES = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    9.99995,
    9.99994,
    -9.99995,
    0.99995,
    -0.0,
    1e-7,
)
THEMES = ("Other", "Access", "Speed", "Fees", "Design", "Support", "Bugs")
EDGE_CASE_THEMES = (None, "", "t" * 101, THUMBS_UP * 100)
EDGE_CASE_LOGITS = (
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0],
    [None, 1.0],
    [math.nan, 0.0],
    [0.0, math.inf],
)
EXTREME_LOGITS = ([1.5, 1.5], [-1e308, 1e308], [900.0, -900.0])
HEADERS = (
    ("review", "rating", "date", "review_id", "bank", "source"),
    ("source_bank", "review_text", "rating", "review_date"),
    (
        "review_id",
        "bank_name",
        "sentiment_label",
        "sentiment_score",
        "identified_theme",
    ),
    ("review_text", "source_bank", "review", "bank", "review_date", "date", "device"),
    ("review_id", "review", "Bank"),
    ("bank",),
)


class _DataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def text(self):
        n_words = self.choice((1, 2, 4, 8, 12)) if self.random() < 0.99 else 300
        words = "".join(
            self.choice(WORDS) + self.choice(SEPARATORS) for _ in range(n_words)
        )
        return self.mostly(self.choice(("", *SEPARATORS[-6:])) + words, EDGE_CASE_TEXTS)

    def review_id(self):
        return (
            "hot"
            if self.random() < 1 / 3
            else self.mostly(f"r{self.randrange(400)}", EDGE_CASE_IDS)
        )

    def day(self):
        return date(2025, 6, 25) + timedelta(
            self.choice((0, 1, 7, 8, self.randrange(240)))
        )

    def moment(self):
        return datetime(2025, 3, 9, 2, 30) + timedelta(
            self.randrange(3), 0, self.randrange(3)
        )

    def review(self, index):
        return {
            "ingest_seq": (index - 50) * 2**33 + self.randrange(9),
            "review_id": self.review_id(),
            "review": self.mostly(self.text(), ("good app", " good app", "slow"), 0.3),
            "rating": self.mostly(self.randint(1, 5), (None, 0, 6, -1)),
            "review_date": self.mostly(self.day(), (None,)),
            "bank": self.mostly(self.choice((BANKS[0], *BANKS)), EDGE_CASE_BANKS),
            "source": self.mostly("feed", (None, "", "None", "s" * 51)),
            "sentiment_label": self.mostly(self.choice(LABELS), EDGE_CASE_LABELS),
            "sentiment_score": self.mostly(
                self.randrange(50_000, 100_000, 5) / 1e5, EDGE_CASE_SCORES
            ),
            "identified_theme": self.mostly(self.choice(THEMES), EDGE_CASE_THEMES),
        }

    def raw_review(self, index):
        return {
            **self.review(index),
            "review_date": self.mostly(str(self.day()), EDGE_CASE_DATES, 0.3),
        }

    def fact(self, review_id):
        row = self.review(0)
        score = Decimal(f"0.{self.randrange(5, 10)}00{self.randrange(2)}")
        return {
            **row,
            "review_id": review_id,
            "bank_id": self.mostly(self.choice((1, 1, 4, 7, 8, 9)), (None, 99)),
            "review_text": row["review"] or "",
            "sentiment_score": self.mostly(score, (None, -score)),
            "created_at": self.mostly(self.moment(), (None,)),
        }

    def change(self, index):
        return {**self.fact(self.review_id() or "hot"), "change_seq": 3 * index - 100}

    def page(self, page_id):
        def make_record():
            row = self.review(0)
            posted_at = self.mostly(self.moment(), (None,))
            fields = dict(
                row, content=row["review"], score=row["rating"], posted_at=posted_at
            )
            return self.mostly(fields, (None, {}))

        return {
            "page_id": page_id,
            "crawl_id": self.randrange(12),
            "app_id": self.choice(("app.a", "app.a", "app.b", "APP.A", "app.unknown")),
            "lang": self.mostly("en", (None, "EN", "am")),
            "country": self.mostly("us", (None, "et")),
            "page_no": self.randint(-1, 5),
            "fetched_at": self.moment(),
            "next_token": self.mostly(f"t{page_id}", (None, ""), 0.3),
            "reviews": self.mostly(
                [make_record() for _ in range(self.randrange(20))], (None, [])
            ),
        }

    def long_page(self):
        reviews_without_ids = [
            {"content": f"review {n}", "posted_at": self.moment()} for n in range(520)
        ]
        overrides = {
            "app_id": "app.b",
            "lang": "en",
            "country": "us",
            "next_token": "more",
        }
        return {
            **self.page(1000),
            **overrides,
            "crawl_id": 99,
            "reviews": reviews_without_ids,
        }

    def output(self, request_id):
        logits = self.mostly(
            [self.gauss(), self.gauss()], EDGE_CASE_LOGITS + EXTREME_LOGITS, 0.3
        )
        ids = {"request_id": request_id, "review_id": self.review_id()}
        return {**ids, "scored_at": self.moment(), "logits": logits}

    def file_body(self):
        header = self.choice(HEADERS)
        newline = self.choice(("\n", "\r\n"))
        buffer = io.StringIO()
        buffer.write(self.mostly("", ("\N{BYTE ORDER MARK}", newline * 60), 0.3))
        writer = csv.writer(
            buffer, lineterminator=newline, quoting=self.choice((0, csv.QUOTE_ALL))
        )
        writer.writerow(header)
        for _ in range(self.randrange(12)):
            row = self.raw_review(0)
            row |= {
                "review_text": self.text(),
                "date": self.raw_review(0)["review_date"],
            }
            row |= {
                "bank_name": row["bank"],
                "source_bank": self.choice(BANKS),
                "device": "phone",
            }
            row["rating"] = self.mostly(
                row["rating"], ("5.0", "4.5", "five", " 3", "9" * 12), 0.4
            )
            fields = [row[name.lower()] for name in header]
            writer.writerow(
                self.mostly(fields, (fields[:2], fields[:2], [], fields + [""]), 0.08)
            )
        body = buffer.getvalue()
        return self.mostly(
            body, ("", body.removesuffix(newline), body + '"cut\noff'), 0.25
        )


def tables(seed: int = 1) -> dict[str, list[dict]]:
    gen = _DataGenerator(seed)
    pages = [*map(gen.page, range(70)), gen.long_page()]
    outputs = [gen.output(n) for n in range(300)]
    stored_ids = [
        *(f"r{n}" for n in range(0, 600, 2)),
        *filter(None, EDGE_CASE_IDS),
        "",
    ]
    short_texts = (
        "the,fee,good app,app app fee,good slow app,pay pay,fee slow pay app".split(",")
    )
    short_reviews = [
        {**gen.review(1000 + n), "bank": f"Terse {n % 7}", "review": short_texts[n % 7]}
        for n in range(137)
    ]
    stop_words = {"the": (True, True), "not": (True, True)}
    stop_words |= {"very": (True, False), "other": (False, True)}
    lemmas = {
        "apps": "app",
        "others": "other",
        "ads": "ad",
        "crashes": "crash",
        "crash": "bang",
    }
    lemmas |= {"very": "quite", "ok": "okay", "updates": "the"}
    apps = ("app.a", "app.a", "app.b", "app.c", "app.d", "app.e")
    return {
        "raw_reviews": [gen.raw_review(n) for n in range(700)],
        "scored_reviews": [*map(gen.review, range(700)), *short_reviews],
        "themed_reviews": [gen.review(n) for n in range(600)],
        "review_pages": pages + gen.choices(pages, k=15) + pages[-1:],
        "review_logits": outputs + gen.choices(outputs, k=40),
        "review_files": [
            {"file_id": n, "file_name": f"f{n % 50}.csv", "body": gen.file_body()}
            for n in range(70)
        ],
        "stored_reviews": [gen.fact(review_id) for review_id in stored_ids],
        "stored_banks": [
            {"bank_id": bank_id, "bank_name": name, "app_name": app_name}
            for bank_id, name, app_name in [
                *[
                    (1, "Alder", None),
                    (4, "Alder ", THUMBS_UP * 100),
                    (7, "Birch", "a" * 101),
                ],
                *[(8, BANKS[-1], "Long"), (9, "O'Dell", ""), (12, "Retired", "Old")],
            ]
        ],
        "bank_apps": [
            dict(
                bank=bank,
                app_id=app,
                app_name=gen.mostly("App", (None,)),
                registry_pos=-n,
            )
            for n, (bank, app) in enumerate(zip(BANKS, apps))
        ],
        "lexicon": [
            {
                "word": word,
                "basic_stop": basic,
                "keyword_stop": keyword,
                "lemma": lemmas.get(word),
            }
            for word in {**stop_words, **lemmas}
            for basic, keyword in [stop_words.get(word, (False, False))]
        ],
        "sentiment_weights": [
            {
                "token": token,
                "negative_weight": gen.gauss(),
                "positive_weight": gen.gauss(),
            }
            for token in (
                "good",
                "slow",
                "log",
                "in",
                "i",
                "keen",
                "crash",
                "t",
                "APP",
                "",
            )
        ],
        "saved_themes": [
            {"theme_rank": rank, "theme": theme, "keywords": keywords}
            for rank, theme, keywords in [
                (7, "Access", ["login", None, "", "log", "login", "APP"]),
                (
                    -2,
                    "Signs",
                    ["c++", "a.b", "\\e", THUMBS_UP, "\N{CYRILLIC SMALL LETTER ZHE}"],
                ),
                (8, "Other", ["fee"]),
                (9, "Access", ["easy use", "app", "log"]),
                (10, "Nothing", []),
            ]
        ],
        "fact_changes": [gen.change(n) for n in range(400)] * 2,
    }


def write_snapshot(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write each table in random row order, split into row groups. Omitted tables are empty."""
    for name, schema in TABLES.items():
        rows = rows_by_table.get(name, [])
        shuffled = random.Random(0).sample(rows, len(rows))
        table = pa.Table.from_pylist(shuffled, to_arrow_schema(schema))
        pq.write_table(table, table_path(str(folder), name), row_group_size=100)
    return str(folder)
