"""Generate small random tables covering the edge cases their schemas allow. All data is synthetic.

IDs and timestamps are drawn from small pools so that ties, cycles, duplicates and boundary values are common. JSON is
randomly corrupted: fields are dropped or nulled, array elements are replaced with scalars, and payloads are truncated.
"""

import json
import random
from pathlib import Path

from tests import builders as make

POST_IDS = [
    str(number)
    for number in (*range(7, 60), *range(9_007_199_254_740_993, 9_007_199_254_741_040))
]
AUTHORS = ["1", "1", "1", "2", "3", "40", "5", "6", "", "unknown", None]
INSTANCES = ["box-a", "box-a", "box-b", "Box-a", " box-ä", "box-😀", "box-Ａ"]
NAMES = ["ann", "ann", "Ann", "bo b", "unknown", "", None]
SOURCES = [
    "timeline",
    "timeline",
    "timeline_conversation",
    "detail",
    "retweet",
    "quote",
    "Detail",
    None,
]
TEXTS = [
    "plain",
    "",
    "  \n",
    'say "hi", \\ ok\r\nnext &amp; #Tag #tag\t$ABC #1 x#no #Größe_2',
    "😀" * 100,
    "é\n" * 51,
    "#ТЕГ #hidden $t1",
]
DATES = [
    "Tue Mar 03 09:15:00 +0000 2026",
    "Mon Mar 3 09:15:00 -0330 2026",
    "Tue, 03 Mar 2026 09:15:00 +0545",
    "Mon Feb 30 09:15:00 +0000 2026",
    "2026-03-03T09:15:00Z",
    "soon",
    "",
]
LOG_MESSAGES = [
    "Fetching timeline (cursor: x)",
    "Parsed 12 tweets | stats",
    "Parsed 1234567890 tweets",
    "Inserted 007 entries",
    "Inserted 3 entr",
    "Details done: 2 fetched, 5 skipped",
    "Details done: 2 fetched, 5",
    "Error adding entries: lost - gone",
    " Inserted 1 entries",
    "Request GET https://feed.example/q/TweetDetail | status=429 duration=0.25s size=1.5kB",
    "Request GET https://feed.example/q/TweetDetail | status=200 dur",
    "",
]


class _Generator(random.Random):
    def post_id(self):
        return POST_IDS[0] if self.random() < 0.3 else self.choice(POST_IDS)

    def link(self):
        return self.choice([self.post_id(), self.post_id(), None, None, ""])

    def time(self):
        hours = self.choice([-492, -50, 0, 0, 0, 1, 24, 72, 72, 84, 144, 156, 228])
        minutes = self.choice([-5, 0, 0, 5, 10, 15])
        microseconds = self.choice([-1, 0, 0, 0, 1])
        return make.at(hours=hours, minutes=minutes, microseconds=microseconds)

    def maybe(self, value, probability=0.9):
        return value if self.random() < probability else None

    def some(self, choices, max_size=3):
        return self.choices(choices, k=self.randint(0, max_size))

    def result(self, depth=0):
        if self.random() < 0.12:
            unavailable = [
                {"__typename": "TweetTombstone"},
                {"__typename": "TweetUnavailable", "reason": "Protected"},
            ]
            return self.choice(
                [
                    *unavailable,
                    *unavailable,
                    {},
                    {"legacy": {}},
                    {"legacy": {"lang": "en"}},
                ]
            )
        names = [
            {"screen_name": self.choice(NAMES), "name": self.choice(NAMES)}
            for _ in range(3)
        ]
        media = [
            {
                "media": [
                    {"media_url_https": url} for url in self.some(["a", "b", "A", None])
                ]
            }
            for _ in range(2)
        ]
        post = make.result(
            self.post_id(),
            self.choice(AUTHORS),
            self.choice(TEXTS),
            retweets=(
                self.result(depth + 1) if depth < 5 and self.random() < 0.3 else None
            ),
            quotes=(
                self.result(depth + 1) if depth < 5 and self.random() < 0.3 else None
            ),
            reply_to=self.link(),
            legacy={
                "created_at": self.choice(DATES),
                "favorite_count": self.randint(0, 3),
                "quoted_status_id_str": self.link(),
                "entities": media[0],
                "extended_entities": media[1],
            },
            core={
                "user_results": {
                    "result": {"core": names[0], "legacy": names[1], **names[2]}
                }
            },
            views={"count": "12"},
        )
        if self.random() < 0.2:
            blocks = {
                "blocks": [{"text": text} for text in self.some([*TEXTS[:3], None])]
            }
            content = {"title": "T", "preview_text": "p", "content_state": blocks}
            post["article"] = {"article_results": {"result": content}}
        if self.random() < 0.2:
            post["note_tweet"] = {
                "note_tweet_results": {"result": {"text": self.choice(TEXTS)}}
            }
        while self.random() < 0.12:
            post = make.visibility_wrapper(post)
        return post

    def member(self):
        return make.member(
            self.result(), "TimelineTweet" if self.random() < 0.9 else "TimelineUser"
        )

    def entry(self):
        prefix = self.choice(
            ["tweet-", "tweet-", "tweet-", "promoted-tweet-", "Tweet-"]
        )
        return self.choice(
            [
                lambda: make.post_entry(self.result(), prefix + self.post_id()),
                lambda: make.post_entry(self.result(), prefix + self.post_id()),
                lambda: make.module_entry(
                    *(self.member() for _ in range(self.randint(0, 6)))
                ),
                lambda: make.cursor_entry(
                    self.choice(["top", "top", "bottom"]),
                    self.choice(["c1", "c2", "c3", ""]),
                ),
            ]
        )()

    def instructions(self):
        add_to_module = {
            "type": "TimelineAddToModule",
            "moduleItems": [self.member(), self.member()],
        }
        add_entries = [
            make.add_entries(*(self.entry() for _ in range(self.randint(0, 5))))
            for _ in range(2)
        ]
        return self.sample(
            [*add_entries, add_to_module, {"type": "TimelineClearCache"}],
            self.randint(0, 4),
        )

    def damaged(self, value):
        if isinstance(value, list):
            invalid_items = [1, "x", None, [], {}]
            return [
                (
                    self.damaged(item)
                    if self.random() < 0.97
                    else self.choice(invalid_items)
                )
                for item in value
            ]
        if isinstance(value, dict):
            fields = self.sample(list(value.items()), len(value))
            return {
                name: self.maybe(self.damaged(item), 0.985)
                for name, item in fields
                if self.random() < 0.985
            }
        return value

    def body(self, document):
        text = json.dumps(
            self.damaged(document),
            indent=self.choice([None, 1]),
            ensure_ascii=self.random() < 0.5,
        )
        malformed = [
            None,
            "",
            "[]",
            "{}",
            "null",
            "<html>",
            text[:-1],
            text + "}",
            text + text,
            f"[{text}]",
        ]
        return (
            self.choice(malformed)
            if self.random() < 0.1
            else text.replace('"legacy"', '"\\u006cegacy"')
        )

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def response(self, response_id):
        envelope = {"received_at": self.time(), "instance": self.choice(INSTANCES[:4])}
        if self.random() < 0.45:
            body = self.body(make.detail_body(*self.instructions()))
            return make.response(
                response_id, body, focal_id=self.link(), kind="detail", **envelope
            )
        roots = self.sample(
            ["z_timeline_urt", "a_timeline_urt", "timeline_urt_notes"],
            self.randint(1, 3),
        )
        body = self.body(
            {
                "data": {
                    "home": {
                        root: {"instructions": self.instructions()} for root in roots
                    }
                }
            }
        )
        return make.response(
            response_id,
            body,
            kind=self.choice(["timeline"] * 20 + ["search"]),
            **envelope,
        )

    def post_result(self, result_id):
        return {
            "result_id": result_id,
            "collector_id": self.maybe(self.randint(1, 9)),
            "tweet_source": self.choice(SOURCES),
            "received_at": self.time(),
            "body": self.body(self.result()),
        }

    def sighting(self, row_id):
        row = make.sighting(
            row_id,
            POST_IDS[0] if self.random() < 0.3 else self.choice(POST_IDS[:85]),
            self.maybe(self.time()),
            text=self.maybe(self.choice(TEXTS)),
            author_id=self.choice(AUTHORS),
            author_handle=self.choice(NAMES),
            author_name=self.choice(NAMES),
            publish_timestamp=self.choice(
                [None, 0, -5, *(int(self.time().timestamp()) for _ in range(4))]
            ),
            received_timestamp=self.maybe(self.time().timestamp()),
            media=self.maybe(self.some(["a", "b", "A", "", None])),
            reply_to_id=self.choice([self.link(), self.choice(POST_IDS)]),
            quote_tweet_id=self.maybe(self.link(), 0.5),
            retweet_tweet_id=self.maybe(self.link(), 0.3),
            tags=self.maybe(self.some(["article", "retweet", "quote", "tweet", None])),
            tweet_source=self.choice(SOURCES),
            views=self.choice(
                [None, "7", "0012", "1e3", "-1", "٣", "9" * 18, "9" * 19, "5\n"]
            ),
            favorite_count=self.maybe(self.randint(0, 50)),
            source_instance=self.maybe(self.choice(INSTANCES)),
        )
        row["tweet_data"]["metadata"] = self.maybe(row["tweet_data"]["metadata"])
        return row

    def dump_row(self, row_id):
        row = self.sighting(row_id) | {"tweet_id": self.choice(POST_IDS)}
        post = row["tweet_data"] | {
            "id": self.maybe(row["tweet_id"]),
            "publish_timestamp": 1772305200.0,
            "extra": [1],
        }
        payloads = [json.dumps(part) for part in (post, row["machine_data"])]
        post_json, machine_json = (
            self.choice([text] * 12 + [text[:-2], "[]", text + "x"])
            for text in payloads
        )
        return row | {"tweet_data": post_json, "machine_data": machine_json}

    def attempts(self, request_id):
        request_fields = {
            "collector_id": self.choice([1, 1, 2, 99]),
            "endpoint": self.choice(["TweetDetail", "HomeTimeline"]),
        }
        return [
            make.attempt(
                request_id,
                self.time(),
                self.choice([200, 200, 399, 400, 429, 429, 429, 503, None]),
                attempt_number,
                duration_s=self.maybe(self.randint(1, 64) / 8),
                size_bytes=self.maybe(self.randint(0, 5000)),
                **request_fields,
            )
            for attempt_number in self.sample([1, 2, 3], self.randint(1, 3))
        ]

    def log_line(self):
        timestamp = self.choice(
            ["2026-03-08 02:30:00,123"] * 8
            + ["2026-02-30 10:00:00,000", "2026-03-02 10:00:00.123"]
        )
        logger = self.choice(["app.x"] * 8 + ["a b", "-"])
        level = self.choice(["INFO"] * 5 + ["ERROR", "info"])
        line = f"{timestamp} - {logger} - {level} - {self.choice(LOG_MESSAGES)}"
        return self.choice([line] * 7 + [line[:30], "Traceback:", "", None])

    def tables(self):
        settings = [None, "", "box", ' "box" ', "\"' box'\" ", "\t'a b'\n", '""']
        return {
            "responses": self.with_copies(
                [self.response(number) for number in range(-3, 150)]
            ),
            "post_results": [self.post_result(number) for number in range(300)],
            "saved_entries": [
                {
                    "file_name": f"{number}.json",
                    "saved_at": self.time(),
                    "body": self.body(self.entry()),
                }
                for number in range(80)
            ],
            "catalogue": [
                self.sighting(number) for number in self.sample(range(-50, 1000), 350)
            ],
            "catalogue_dump": self.with_copies(
                [self.dump_row(number) for number in range(120)]
            ),
            "post_lookups": [
                {
                    "lookup_id": number,
                    "tweet_id": self.choice([self.link(), " 7"]),
                    "asked_at": self.maybe(self.time()),
                }
                for number in range(300)
            ],
            "request_log": self.with_copies(
                [row for number in range(200) for row in self.attempts(number)]
            ),
            "service_log": self.with_copies(
                [
                    {
                        "run_id": run_id,
                        "line_no": line_no,
                        "collector_id": 1,
                        "line": self.log_line(),
                    }
                    for run_id in range(6)
                    for line_no in self.sample(range(1, 200_000), 50)
                ]
            ),
            "collectors": [
                {
                    "collector_id": number,
                    "machine_id": self.choice(settings),
                    "account_name": self.choice(settings[1:6]) if number > 1 else None,
                    "region": self.choice(["europe", "us-east", None]),
                }
                for number in range(1, 9)
            ],
        }


def write_messy_tables(data_dir: Path, seed: int) -> str:
    """Generate every input table, write it to ``data_dir`` as Parquet, and return the directory path."""
    for table, rows in _Generator(seed).tables().items():
        make.write_rows(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)
