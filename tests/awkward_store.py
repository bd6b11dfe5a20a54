"""A small edge-case store dataset with many nulls, duplicates, ties, hot keys and malformed files.

All names, ids and texts are synthetic test data, and the invalid JSON is intentional.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import AUTHOR_COUNTS, COLUMNS, FLAGS, landed, write_tables

APPIDS = [*range(10, 610, 10), 499_999, 500_000, 500_001, 2**31 + 5]
HOT_APP = APPIDS[3]
TAGIDS = [1, 2, 3, 4, 5, 6, 5432, 1091588]
STEAMIDS = [83_000_000_000_000_001 + offset for offset in range(150)]
NAMES = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "dos\r\nline",
    "丁丮 🎲",
    "null",
    "Plain",
]
COMPANIES = [None, "", "Acme", "acme", "Acme ", "Zed", "Éclair", "🎲 Works", "ｆull"]
TEXTS = [
    None,
    "",
    "   ",
    "great fun",
    "Boring, refund!",
    "好玩极了",
    "очень скучно",
    "🙂🙂",
    "line\n\nbreak",
]
COUNTS = [
    None,
    -3,
    0,
    0,
    1,
    10,
    99,
    100,
    499,
    500,
    10_000,
    10_001,
    100_000,
    100_001,
    2**31 - 1,
]
PRICES = [
    None,
    "-1.00",
    "0.00",
    "0.99",
    "5.00",
    "5.01",
    "10.00",
    "20.00",
    "40.00",
    "59.99",
]
RELEASES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2009, 12, 31, 23, 59, 59),
    datetime(2012, 1, 1),
    datetime(2020, 2, 29, 3),
    datetime(2020, 3, 7),
    datetime(2020, 3, 8, 2, 30),
    datetime(2021, 3, 1),
    datetime(2025, 12, 31, 23, 59, 59, 999_999),
    datetime(2026, 1, 1),
    datetime(2099, 1, 1),
]
REVIEW_TIMES = [
    datetime(1969, 12, 31, 23),
    datetime(2020, 3, 8, 1, 30),
    datetime(2020, 5, 31, 23),
    datetime(2025, 1, 1),
]
REVIEW_DELAYS = [
    timedelta(0),
    timedelta(minutes=30),
    timedelta(minutes=60, microseconds=1),
    timedelta(days=1, hours=1),
]
BROKEN_JSON = [
    "",
    "  ",
    "{",
    '[{"recommendationid": "1"',
    "<html>502</html>",
    "[]\n\n*",
    "{'single': 1}",
]
UNEXPECTED_JSON = [
    "null",
    "7",
    '"text"',
    "{}",
    "[]",
    '{"response": {}}',
    '{"response": []}',
    '{"response": null}',
]
INVALID_ELEMENTS = [None, 5, "text", [1], {}]


class EdgeCaseGenerator(random.Random):
    def some(self, values, max_size):
        return [self.choice(values) for _ in range(self.randint(0, max_size))]

    def maybe(self, value):
        return value if self.random() > 0.1 else None

    def tags(self):
        tagids = self.some([*TAGIDS, 77, None], 5)
        tags = [
            {"tagid": tagid, "weight": self.choice([None, -1, 0, 5, 5, 90])}
            for tagid in tagids
        ]
        return self.maybe([self.maybe(tag) for tag in tags])

    def app(self, appid):
        price = self.choice(PRICES)
        percent = self.choice([None, -1, 0, 50, 99, 100, 101])
        return {
            "appid": appid,
            "name": self.choice(NAMES),
            "reviews": self.maybe(
                {"total_reviews": self.choice(COUNTS), "percent_positive": percent}
            ),
            "release_date": self.choice(RELEASES),
            "tagids": self.tags(),
            "publishers": self.maybe(self.some(COMPANIES, 3)),
            "developers": self.maybe(self.some(COMPANIES, 3)),
            "price": price and Decimal(price),
        }

    def review_time(self):
        return self.maybe(self.choice(REVIEW_TIMES) + self.choice(REVIEW_DELAYS))

    def review(self, review_id):
        steamid = self.choice([None, 0, STEAMIDS[0], *self.sample(STEAMIDS, 12)])
        counts = {
            name: self.choice([None, -5, 0, 119, 120, 600, 3000])
            for name in AUTHOR_COUNTS
        }
        author = {"steamid": steamid, **counts}
        return {
            "recommendationid": review_id,
            "appid": self.choice([HOT_APP, *self.sample(APPIDS, 2)]),
            "author": self.maybe(author),
            "review": self.choice(TEXTS),
            "timestamp_created": self.review_time(),
            "timestamp_updated": self.review_time(),
            "weighted_vote_score": self.choice(
                [None, Decimal(0), Decimal("0.5"), Decimal("0.50000000000000000001")]
            ),
            **{name: self.choice([None, True, False]) for name in ("voted_up", *FLAGS)},
        }

    def raw(self, **fields):
        """Build a JSON object in which any field may be missing or null, and any number quoted or unparseable."""

        def maybe_corrupt(value):
            if type(value) is int:
                return self.choice(
                    [value] * 8 + [str(value)] * 4 + ["n/a", {"nested": 1}]
                )
            return (
                self.choice([value] * 20 + ["oops"])
                if isinstance(value, (dict, list))
                else value
            )

        return {
            key: self.maybe(maybe_corrupt(value))
            for key, value in fields.items()
            if self.random() > 0.05
        }

    def raw_list(self, factory, max_size=6):
        return [
            factory() if self.random() > 0.05 else self.choice(INVALID_ELEMENTS)
            for _ in range(self.randint(0, max_size))
        ]

    def raw_entry(self):
        return self.raw(
            appid=self.choice(APPIDS),
            name=self.choice(NAMES),
            last_modified=self.choice([1, 2]),
            price_change_number=9,
        )

    def raw_tag(self):
        return self.raw(tagid=self.choice([*TAGIDS, 88, 89]), name=self.choice(NAMES))

    def raw_item(self):
        def make_company():
            return self.raw(name=self.choice(COMPANIES))

        return self.raw(
            appid=self.choice([*APPIDS, 7, 8]),
            tags=self.raw_list(
                lambda: self.raw(tagid=self.choice(TAGIDS), weight=5), 3
            ),
            basic_info=self.raw(
                publishers=self.raw_list(make_company, 2),
                developers=self.raw_list(make_company, 2),
            ),
            name=self.choice(NAMES),
            reviews=self.raw(
                summary_filtered=self.raw(
                    review_count=10, percent_positive=50, review_score=5
                )
            ),
            release=self.raw(steam_release_date=self.choice([0, -1, 1_583_634_600])),
            best_purchase_option=self.raw(
                final_price_in_cents=self.choice([0, 99, 500])
            ),
        )

    def raw_review(self):
        return self.raw(
            author=self.raw(
                steamid=self.choice(STEAMIDS),
                last_played=5,
                **dict.fromkeys(AUTHOR_COUNTS, 7),
            ),
            recommendationid=self.choice(
                [self.randint(1, 40), self.randint(2**31, 2**31 + 80)]
            ),
            review=self.choice(TEXTS),
            timestamp_created=self.choice([0, 1_583_634_600]),
            timestamp_updated=self.choice([0, 1_583_634_600, 1_767_225_600]),
            votes_funny=2**32 - 1,
            weighted_vote_score=self.choice([0, 0.5, "0.435807377099990845"]),
            comment_count=self.choice([3, 2**31]),
            **{
                name: self.choice([True, False, "yes"]) for name in ("voted_up", *FLAGS)
            },
        )

    def document(self, content):
        return (
            json.dumps(content, indent=2)
            if self.random() > 0.2
            else self.choice(BROKEN_JSON + UNEXPECTED_JSON)
        )

    def response(self, key, factory):
        return self.document({"response": {key: self.raw_list(factory)}})

    def store_item_files(self):
        file_names = (
            f"{i}-{i + 9}{self.choice(['.json'] * 9 + ['.json.bak'])}"
            for i in range(40)
        )
        return landed(
            {name: self.response("store_items", self.raw_item) for name in file_names}
        )

    def review_files(self):
        files = {
            f"{appid}.json": self.document(self.raw_list(self.raw_review))
            for appid in self.sample(APPIDS, 45)
        }
        for appid in self.sample(APPIDS, 12):
            partial_payload = self.document([self.raw_review()])
            files[f"{appid}-failed.json"] = partial_payload + self.choice(
                ["\n\nAb+c=", "\n\n\n*", ""]
            )
        invalid_names = (
            "copy of 10.json",
            "10.JSON",
            "10.json.bak",
            "10.json\n",
            ".json",
            "-10.json",
        )
        file_names = (*invalid_names, *(f"00{appid}.json" for appid in APPIDS[:6]))
        return landed(
            files | {name: json.dumps([self.raw_review()]) for name in file_names}
        )

    def review_pages(self):
        pages = []
        for appid in self.sample(APPIDS, 25):
            for page_no in range(1, self.randint(2, 6)):
                summary = self.raw(total_reviews=page_no)
                payload = self.raw(
                    query_summary=summary, reviews=self.raw_list(self.raw_review, 4)
                )
                payload["cursor"] = self.choice(
                    [
                        None,
                        f"c{page_no}",
                        f"c{page_no}",
                        f"c{page_no + 1}",
                        f"C{page_no}",
                    ]
                )
                metadata = {
                    "appid": appid,
                    "page_no": page_no,
                    "sent_cursor": f"c{page_no}",
                }
                pages.append(
                    {
                        **metadata,
                        "fetched_at": self.choice(REVIEW_TIMES),
                        "payload": self.document(payload),
                    }
                )
        pages += self.sample(pages, 15)
        self.shuffle(pages)
        return pages

    def tables(self):
        whitelists = [None, [], [1], [1, 2], [1, 1], [1, None], [None], [77], [999]]
        filters = [
            (whitelist, blacklist)
            for whitelist in whitelists
            for blacklist in (None, [], [1], [3, None])
        ]
        return {
            "apps": [self.app(appid) for appid in APPIDS[2:]],
            "store_tags": [
                {"tagid": tagid, "tagname": self.choice(NAMES)}
                for tagid in [*TAGIDS, 99]
            ],
            "reviews": [self.review(review_id) for review_id in range(1, 501)],
            "tag_filters": [
                {
                    "filter_id": filter_id,
                    "subtitle": self.choice(NAMES),
                    "whitelist": whitelist,
                    "blacklist": blacklist,
                }
                for filter_id, (whitelist, blacklist) in enumerate(filters)
            ],
            "app_list": [
                {
                    "line_no": line_no,
                    "appid": self.maybe(self.choice(APPIDS[:-8])),
                    "last_modified": self.maybe(1),
                }
                for line_no in self.sample(range(-50, 5000), 260)
            ],
            "app_list_pages": [
                {"page_no": i, "payload": self.response("apps", self.raw_entry)}
                for i in range(30)
            ],
            "tag_list_files": landed(
                {
                    f"tags-{i}.json": self.response("tags", self.raw_tag)
                    for i in range(12)
                }
            ),
            "store_item_files": self.store_item_files(),
            "review_files": self.review_files(),
            "review_pages": self.review_pages(),
        }


def write(folder, seed=1):
    return write_tables(folder, **EdgeCaseGenerator(seed).tables())


def write_empty_tables(folder):
    return write_tables(folder, **{name: [] for name in COLUMNS})
