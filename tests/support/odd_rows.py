"""Input tables generated by randomly sampling edge-case values.

All data is synthetic, and much of it is intentionally malformed. Low cardinality makes ties,
duplicates and shared baskets common. Purchases are skewed: one customer accounts for a third.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, timedelta

EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2019-08",
        "2019-08x",
        "2019-08-32",
        "2019-07-00",
        "2019-02-29",
        "2016-02-29",
    ),
    *(
        "2019-8-01",
        "2018-13-01",
        "2019-00-10",
        "2018-1x",
        " 2019-08-01",
        "２０１９-08-01",
    ),
    *(
        "2019-08-05 10:00:00",
        "2019-07-051",
        "2019/08/05",
        "05.08.2019",
        "2019-08-05\n",
        "t_dat",
    ),
    *(
        "1899-12-31",
        "1900-01-01",
        "1970-01-01",
        "2020-01-01",
        "2099-12-31",
        "2100-01-01",
    ),
]

EDGE_CASE_PRICES = [
    *(
        None,
        "",
        "0",
        "-0",
        "0.00",
        "-5",
        "-19.99",
        "007",
        "9999999.99999999999999999",
        "12345678",
    ),
    *(
        "0.00000000000000001",
        "-0.00000000000000001",
        "0.000000000000000001",
        "5.000",
        "1e2",
    ),
    *("12,99", "n/a", " 5", "5 ", "5\n", "+5", "5.", ".5", "--5", "５", "NaN"),
]

EDGE_CASE_RATES = [
    *(
        None,
        "",
        "{}",
        "0",
        "n/a",
        "[1]",
        "{'usd': 0.5",
        "{'usd': 0.5,}",
        "{,}",
        "{usd: 0.5}",
    ),
    *(
        "{'usd': 0.5} x",
        "{'usd': 0.5}{'usd': 2}",
        "{'usd': 0.5 'byn': 2}",
        "{'usd\": 0.5}",
    ),
    *(
        " {\n'usd'\t:\r0.5 , 'byn':3 } \n",
        '{"USD": 1.25, \'Byn\': "2", "eur": \'0.9\'}',
    ),
    *(
        "{'usd': .5}",
        "{'usd': 5.}",
        "{'usd': 01}",
        "{'usd': +1}",
        "{'usd': NaN}",
        "{'usd': 1/2}",
    ),
    *(
        "{'usd': '01', 'byn': ' 2', 'eur': '2 '}",
        "{'usd': null, 'byn': true, 'eur': ''}",
    ),
    *(
        "{'usd': 5e-1, 'byn': 2E+0, 'eur': '9e-1'}",
        "{'usd': -0.5, 'byn': 0, 'eur': -0}",
    ),
    *(
        "{'usd': 1, 'USD': 2, 'byn': 3, 'byn': 'n/a'}",
        "{'usd': 'n/a', 'Usd': 4, 'x': 1234567}",
    ),
    *("{'usd': 0.123456785, 'byn': 0.12345678499999999999999, 'eur': -0.000000005}",),
    *("{'usd': 99999.999999994, 'byn': 99999.999999995, 'eur': 100000}",),
    *(
        "{'usd': 1e-30, 'byn': 1e30}",
        "{'usd': 0.5, 'x': {'byn': 2}}",
        "{'usd': 0.5, 'x': [1]}",
    ),
    *(
        "{'note': \"'usd': 9\", 'byn': 2}",
        "{'usd ': 2, '': 3, 'é': 4}",
        "{'x': 'a\tb', 'usd': 2}",
    ),
    *(
        '{"\\u0075sd": 0.7, "a\\"b": 1, "byn": 2}',
        "{'x': '}, {', 'usd': 3}",
        "{'x': '\\q', 'usd': 3}",
    ),
    "__import__('os').getcwd()",
]

CUSTOMER_IDS = [
    *(f"c{n:02}" for n in range(24)),
    "",
    " ",
    "C01",
    'a,"b"',
    "é\n",
    "customer_id",
]
ARTICLE_IDS = [
    *(f"0{n}" for n in range(101, 113)),
    "00101",
    "0",
    "",
    "X1",
    "0" + "9" * 45,
    "\U0001f9e6",
]
UNKNOWN_CUSTOMER_IDS = [None, "stranger", "c01 ", "null"]
UNKNOWN_ARTICLE_IDS = [
    None,
    "101",
    "102",
    "000",
    "9" * 45,
    "0999",
    "x1",
    "１０１",
    "101\n",
    "\uff5e",
]
PRODUCT_GROUPS = [
    "Tops",
    "Shoes",
    "Bags, Belts",
    "tops",
    "Tops ",
    "Écharpes",
    "\uff5e",
    "\U0001f9e6",
    "",
    None,
]

SPELLINGS = [
    *"the the the cat cat The CAT! dog. it's ' 2019 219 100 0 -- well-known café null word".split(),
    *(
        "cafe\u0301",
        "İz",
        "\u212aelvin",
        "Straße",
        "ΟΔΟΣ",
        "Вода",
        "ぬ",
        "a\u200bb",
        "\ufeffthe",
        "\U0001f9e6",
    ),
]
SEPARATORS = [
    *" " * 20,
    "  ",
    *"\t\x0b\x0c\x1c\x1f\x85\xa0\u1680\u2003\u2028\u202f\u3000\n\r",
    "\r\n",
]

PURCHASE_HEADER = "t_dat,customer_id,article_id,price,sales_channel"
CUSTOMER_HEADER = "customer_id,home_store,signup_date,club_member_status,fashion_news_frequency,age,postal_code"


class _RandomDataGenerator(random.Random):
    def mostly(
        self, default: object, edge_cases: Sequence, edge_case_rate: float = 0.2
    ) -> object:
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def day(self) -> date:
        month_index = self.randrange(2018 * 12 + 6, 2020 * 12)
        return date(
            month_index // 12, month_index % 12 + 1, self.choice([1, 2, 15, 28])
        )

    def purchases(self) -> list[tuple]:
        rows = []
        for _ in range(900):
            purchase_date = self.day()
            t_dat = self.mostly(purchase_date.isoformat(), EDGE_CASE_DATES, 0.12)
            customer_id = self.mostly(
                self.choice(CUSTOMER_IDS + UNKNOWN_CUSTOMER_IDS), ["c00"], 1 / 3
            )
            for _ in range(self.randint(1, 4)):
                usd_rate = self.choice(["0.5", "0.5", "0.55", "0.56", "0.45", "2"])
                row = (
                    t_dat,
                    customer_id,
                    self.mostly(self.choice(ARTICLE_IDS), UNKNOWN_ARTICLE_IDS, 0.15),
                    self.mostly(self.choice(["5", "10.00", "19.99"]), EDGE_CASE_PRICES),
                    self.mostly("store", ["web", None]),
                    self.mostly(
                        self.choice(["USD", "EUR", "BYN"]),
                        ["usd", "USD ", "EUR\n", "", None],
                    ),
                    self.mostly(
                        f"{{'usd': {usd_rate}, 'eur': 0.9, 'byn': 2.1}}",
                        EDGE_CASE_RATES,
                        0.4,
                    ),
                )
                for _ in range(self.mostly(1, [2, 3])):
                    rows.append(
                        (
                            *row,
                            purchase_date
                            + timedelta(self.mostly(1, [-3, 7, 8, 31, 90, 400])),
                        )
                    )
        return rows

    def customers(self) -> list[tuple]:
        return [
            (
                customer_id,
                self.choice(['Mall, "Old"', " padded ", "two\nlines", "", None]),
                self.mostly(date(2015, 1, 1), [None]),
                self.mostly("ACTIVE", ["PAUSED", "active", "ACTIVE ", "", None], 0.3),
                self.mostly("Regularly", ["NONE", "regularly", "", None]),
                self.choice([None, -1, 0, 22, 23, 40, 59, 60, 999]),
                self.choice(["00123", None]),
            )
            for customer_id in [*CUSTOMER_IDS, "never bought"]
        ]

    def articles(self) -> list[tuple]:
        texts = ['Tee, "plain"', "two\r\nlines", "back\\", "", None]
        return [
            (
                article_id,
                self.choice([None, -5, 1, 2, 3]),
                *self.choices(texts, k=3),
                product_group,
                self.choice(texts),
            )
            for article_id, product_group in zip(ARTICLE_IDS, PRODUCT_GROUPS * 2)
        ]

    def purchase_line(self) -> str:
        fields = [
            self.mostly(
                self.choice(["2019-07-01", "2019-07-02", str(self.day())]),
                EDGE_CASE_DATES,
            ),
            self.choice(CUSTOMER_IDS + UNKNOWN_CUSTOMER_IDS),
            self.choice(ARTICLE_IDS + UNKNOWN_ARTICLE_IDS),
            self.mostly(self.choice(["5", "19.99"]), EDGE_CASE_PRICES),
            "store",
            "extra" * 500,
        ]
        line = ",".join(field or "" for field in fields[: self.mostly(5, range(7))])
        return self.mostly(line, [PURCHASE_HEADER, " ", line + "\r"], 0.05)

    def customer_line(self, ages: Sequence[str]) -> str:
        fields = [
            self.choice(
                [
                    "c01",
                    "c02",
                    "c03",
                    '"c04"',
                    "new1",
                    "new2",
                    " ",
                    '"a,""b"""',
                    "",
                    '""',
                ]
            ),
            self.mostly(
                '"Mall, ""Old"""',
                ["", '""', " x ", '"a\nb"', 'a"b', '"open', '"a"b', "a\rb"],
                0.4,
            ),
            self.mostly("2015-01-01", [""]),
            self.choice(["ACTIVE", "PAUSED", ""]),
            self.choice(["Regularly", "2019-02-29"]),
            self.choice(ages),
            self.choice(["00123", "1234567890", ""]),
            "extra",
        ]
        return self.mostly(
            ",".join(fields[: self.mostly(7, range(9))]), [CUSTOMER_HEADER], 0.05
        )

    def text(self) -> str:
        tokens = self.choices(SPELLINGS, k=self.choice([0, 1, 2, 3, 8, 30]))
        return self.mostly("", SEPARATORS) + "".join(
            token + self.choice(SEPARATORS) for token in tokens
        )


def generate_edge_case_rows(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every input table, keyed by table name."""
    generator = _RandomDataGenerator(seed)
    purchase_files = {
        "a.csv": PURCHASE_HEADER,
        "b/c=d.csv": "2019-07-01,c01,0101,5",
        "e.csv": "",
    }
    customer_files = {
        "a.csv": (2, CUSTOMER_HEADER, ["22", "60", "-1", "007", ""]),
        "b.csv": (1, CUSTOMER_HEADER, ["34.0", "59", "34.5", "1000"]),
        "c.csv": (2, CUSTOMER_HEADER, ["23", "unknown", " 5", '"5\n"']),
        "no header.csv": (3, "c05,,,,,40,", ["40"]),
        "blank.csv": (1, "", ["40"]),
        "broken.csv": (1, 'a,"b', ["40"]),
        "wide.csv": (1, ",".join("aab") + "," * 9, ["40"]),
    }
    text_files = [
        "a.txt",
        "b.txt",
        "c d.txt",
        "_e.txt",
        "drafts/f.txt",
        "drafts/old/g.txt",
    ]
    return {
        "purchases": generator.purchases(),
        "customers": generator.customers(),
        "articles": generator.articles(),
        "purchase_csv_lines": [
            (
                name,
                line_number,
                generator.purchase_line() if line_number > 3 else first_line,
            )
            for name, first_line in purchase_files.items()
            for line_number in range(3, 300)
        ],
        "customer_csv_lines": [
            (
                name,
                line_number,
                generator.customer_line(ages) if line_number > 2 else first_line,
                date(2020, 1, day),
            )
            for name, (day, first_line, ages) in customer_files.items()
            for line_number in range(2, 20)
        ],
        "prior_streaks": [
            (customer_id, month, generator.randint(1, 6))
            for month in (date(2018, 7, 31), date(2018, 8, 31))
            for customer_id in [None, *generator.sample(CUSTOMER_IDS, 20), "stranger"]
        ],
        "text_lines": [
            *(
                (
                    name,
                    line_number,
                    generator.text(),
                    date(2019, generator.choice([1, 8, 9, 12]), 1),
                )
                for name in text_files
                for line_number in range(1, generator.randint(2, 40))
            ),
            ("long.txt", 1, "many words " * 20_000, date(2019, 8, 31)),
            ("wordless.txt", 1, "-- 0", date(2018, 12, 5)),
            ("wordless.txt", 2, "", date(2019, 5, 5)),
        ],
        "documents": [
            (
                doc_id,
                generator.mostly(generator.text(), [None]),
                generator.choice(["en", "de", "", None]),
            )
            for doc_id in range(80)
        ],
    }
