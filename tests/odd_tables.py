"""Small edge-case tables with many ties, nulls, duplicates and malformed strings.

All data is synthetic, including the deliberately corrupted JSON.
"""

import json
import random
from datetime import timedelta, timezone

from mailtrail.schema import EVENT_CLASSES
from tests.support import at, make_event, make_outcome, write_tables

_URIS = [
    "s3a://landing/open/a.json",
    "s3n://landing/open/a.json",
    "s3://landing/open/a.json",
    "s3a:///no-bucket",
    "s3a://no-file/",
    "s3a://no-slash",
    "S3A://landing/upper.json",
    "s3é://wide/x%20y.json",
    "file:///srv/mail/a.json",
]
_ADDRESSES = [
    "ann@example.test",
    " Ann@Example.test ",
    "ÉVA@example.test",
    "éva@example.test",
    "two@ats@other.test",
    "\ttab@other.test",
    "no-at",
    "ends@",
    "\U0001f381@other.test",
    "\uff41@other.test",
    "",
    "  ",
    None,
]
_INVALID_PAYLOADS = [
    "[7]",
    "404",
    "null",
    "see log",
    '{"timestamp":"20',
    "{} {}",
    "{'a':1}",
    "[{}]",
    "",
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "2025",
    "09:30",
    "2025-02-30T10:00:00Z",
    "14/01/2025 09:30",
]
_INVALID_RECORDS = [
    "",
    " \t\r",
    "{",
    "}",
    "null",
    '"ping"',
    '  "send": {}',
    '[{"send":{}}]',
    "{'send':{}}",
    '{"send":{}} trailing',
    '{"send":{}}{"send":{}}',
    '{"send":{}},{"send":{}}',
    '{"send":{}}]}',
    '{"mail":{"source":"a\\qb"},"send":{}}',
    '{"mail":{"source":"a" "messageId":"b"},"send":{}}',
]


def write_edge_case_tables(data_dir, seed=1):
    factory = _RowFactory(seed)
    log = factory.repeated([factory.log_row() for _ in range(1500)])
    log += factory.repeated([factory.quiet_reader_row() for _ in range(200)])
    log += factory.repeated([factory.blocked_domain_row(i) for i in range(120)])
    log += factory.repeated([factory.old_row() for _ in range(60)])
    return write_tables(
        data_dir,
        mail_log=log,
        mail_history=[factory.log_row() for _ in range(100)],
        mail_requests=factory.repeated([factory.request() for _ in range(300)]),
        mail_records=[factory.record(i, log) for i in range(500)],
        mail_lines=[factory.line(i) for i in range(500)],
        mail_files=[
            {
                "file_uri": uri,
                "folder": "open",
                "modified_at": at(),
                "size_bytes": i % 2,
            }
            for i, uri in enumerate(_URIS)
        ],
    )


class _RowFactory(random.Random):
    def mostly(self, default, *edge_cases):
        return default if self.random() < 0.85 else self.choice(edge_cases)

    def some_of(self, fields):
        selected = [item for item in fields.items() if self.random() < 0.85]
        return dict(self.sample(selected, len(selected)))

    def repeated(self, rows):
        return rows + self.choices(rows, k=len(rows) // 10)

    def instant(self):
        """Return a timestamp, usually half-hour aligned, to hit window boundaries of 30 minutes to a week."""
        return at(
            days=self.choice([-15, -8, -1, -1, 0, 0, 1, 7]),
            minutes=30 * self.randint(-2, 3),
            microseconds=self.mostly(0, -1, 1),
        )

    def time_text(self):
        timestamp = self.instant()
        offset_iso = timestamp.astimezone(
            timezone(timedelta(hours=5, minutes=30))
        ).isoformat()
        naive_iso = timestamp.replace(tzinfo=None).isoformat()
        return self.mostly(
            self.choice([naive_iso + "Z", offset_iso, naive_iso]), *_INVALID_TIMESTAMPS
        )

    def message_id(self):
        return self.mostly(
            f"m{self.randrange(150)}", "bulletin", "bulletin", "M1", "m1 ", "", None
        )

    def address(self):
        return self.choice(
            [self.choice(_ADDRESSES), f"user{self.randrange(60)}@example.test"]
        )

    def addresses(self):
        return self.mostly(
            [self.address() for _ in range(self.randint(1, 2))], None, []
        )

    def feedback(self):
        def make_recipient():
            fields = {
                "emailAddress": self.address(),
                "status": self.choice(["5.1.1", None]),
            }
            return self.some_of(
                {**fields, "diagnosticCode": 'smtp; 550 "größe"\n\thop 1'}
            )

        return [
            self.mostly(make_recipient(), make_recipient(), None, 7)
            for _ in range(self.randint(0, 3))
        ]

    def payload(self):
        ip = f"192.0.2.{self.randrange(250)}"
        fields = {
            "timestamp": self.mostly(self.time_text(), 1736121600),
            "ipAddress": self.mostly(ip, "proxy", "proxy", "", 7, None),
            "userAgent": self.choice(
                ["Reader/1.0", " READER /2", "Proxy", "/1", "", 5, None, {}]
            ),
            "link": self.choice(
                [f"https://shop.test/{self.randrange(8)}#a?b", "?x", 3, ["x"]]
            ),
            "processingTimeMillis": self.mostly(
                self.randrange(99), -1, "5", 1.0, 2**62 + 1, 2**64
            ),
        }
        fields["recipients"] = self.mostly(
            self.addresses(), [7, self.address()], "x", {}
        )
        if self.random() < 0.5:
            fields["bounceType"] = self.mostly("Permanent", None, True, 5, "")
            fields["bounceSubType"] = self.mostly(
                "ÜberVoll", None, ["A", {"z": 1, "a": 2}]
            )
            fields["bouncedRecipients"] = self.mostly(self.feedback(), None, {})
        if self.random() < 0.3:
            fields["complaintSubType"] = self.choice([None, "OnList"])
            fields["complaintFeedbackType"] = self.mostly("Abuse", None)
            fields["complainedRecipients"] = self.feedback()
        return self.mostly(self.some_of(fields), {})

    def as_text(self, value):
        separators = self.choice([(",", ":"), (" , ", " : ")])
        return json.dumps(
            value, separators=separators, ensure_ascii=self.random() < 0.5
        )

    def payload_text(self):
        return self.mostly(self.as_text(self.payload()), *_INVALID_PAYLOADS)

    def event_class(self):
        valid_class = self.choice(
            [*EVENT_CLASSES, "send", "delivery", "bounce", "open", "open", "click"]
        )
        return self.mostly(valid_class, None, "", "Open", "send ", "delay")

    def log_row(self):
        bucket, filename = self.choice(
            [
                ("landing", "open/a.json"),
                ("not-supported", _URIS[2]),
                ("", "no-bucket"),
                ("x", "y"),
            ]
        )
        return make_event(
            self.event_class(),
            self.message_id(),
            self.mostly(self.instant(), None),
            etl_time=at() if bucket == "" else self.instant(),
            mail_time=self.time_text(),
            account=self.mostly(
                self.choice(["shop", "shop", "bank"]), "Shop", "", None
            ),
            mail_to=self.addresses(),
            subject=self.choice(
                ["Hi", "hi", "", "é", "e\u0301", "\U0001f381", "\uff41", None]
            ),
            event_time=self.time_text() or "",
            event_type=self.choice(["permanent", "transient", "transient", "none", ""]),
            event_subclass=self.choice(["general", "none", ""]),
            event_recipients=self.mostly(
                self.as_text(self.feedback()), *_INVALID_PAYLOADS, "{}"
            ),
            event_data=self.payload_text(),
            bucket=bucket,
            filename=filename,
        )

    def quiet_reader_row(self):
        event_class = self.mostly(
            self.choice(["delivery", "bounce"]), "open", "click", "send"
        )
        address = f"quiet{self.randrange(8)}@example.test"
        return {**self.log_row(), "event_class": event_class, "mail_to": [address]}

    def blocked_domain_row(self, index):
        """Build an event for a domain that accepts all mail before a cutoff and bounces it from then on."""
        time = self.instant()
        event_class = "delivery" if time < at() else "bounce"
        return make_outcome(event_class, f"strict{index}", time, "anyone@strict.test")

    def old_row(self):
        """Build an event timestamped at or just before the archive cutoff."""
        time = at(days=-21) + self.choice([-2, -1, -1, 0]) * timedelta(microseconds=1)
        time_overrides = self.choice(
            [{"completion_time": time}, {"mail_time": time.isoformat()}, {}]
        )
        message_id = self.mostly(f"old{self.randrange(30)}", self.message_id(), None)
        defaults = {
            "message_id": message_id,
            "completion_time": None,
            "mail_time": "soon",
        }
        return {**self.log_row(), **defaults, "etl_time": time, **time_overrides}

    def request(self):
        message_id = self.mostly(self.message_id(), f"lost{self.randrange(9)}")
        region = self.mostly(self.choice(["NA", "EU"]), "na", "NA ", "", None)
        return {
            "message_id": message_id,
            "recipient": self.addresses(),
            "request_time": self.mostly(self.instant(), None),
            "region": "MEA" if str(message_id).startswith("lost") else region,
        }

    def mail(self):
        def make_header_id():
            return self.mostly(f"<{self.randrange(120)}>", " <1> ", "", None)

        header_names = [
            "X-Send-Id",
            " x-send-id ",
            "List-Unsubscribe",
            "In-Reply-To",
            "IN-REPLY-TO",
            None,
        ]
        tag_values = [None, [], [None], ["a", "a"], ["b", None, "A"]]
        tags = {tag: self.choice(tag_values) for tag in ("campaign", "Campaign")}
        common_headers = {
            "from": self.addresses(),
            "to": self.addresses(),
            "messageId": make_header_id(),
        }
        return self.some_of(
            {
                "timestamp": self.time_text(),
                "source": "shop@example.test",
                "sendingAccountId": "shop",
                "messageId": self.message_id(),
                "destination": self.addresses(),
                "headersTruncated": self.choice([True, False, None]),
                "tags": self.some_of(tags),
                "headers": [
                    self.mostly(
                        {"name": self.choice(header_names), "value": make_header_id()},
                        None,
                    )
                    for _ in range(self.randint(0, 3))
                ],
                "commonHeaders": self.some_of(
                    {**common_headers, "subject": '"{Größe}" \U0001f381\n'}
                ),
            }
        )

    def folder(self):
        return self.mostly(self.choice(EVENT_CLASSES), "delay", "opens")

    def record(self, record_id, log):
        folder = self.folder()
        declared_class = self.mostly(folder, *EVENT_CLASSES)
        raw_event = {
            "eventType": self.mostly(declared_class.title(), None, "", "Open "),
            "mail": self.mostly(self.mail(), None),
            self.choice(EVENT_CLASSES): self.mostly(None, "{}"),
            declared_class: self.payload_text(),
        }
        if self.random() < 0.2:
            existing_event = self.choice(log[:20])
            raw_event = {
                "eventType": self.mostly(existing_event["event_class"], None),
                "mail": {
                    "messageId": self.choice([existing_event["message_id"], "resent"])
                },
                folder: existing_event["event_data"],
            }
        return {
            "record_id": record_id,
            "folder": folder,
            "file_uri": self.choice(_URIS),
            "raw_event": None if self.random() < 0.03 else raw_event,
        }

    def line(self, line_id):
        folder = self.folder()
        wrong_types = {
            "destination": "x",
            "headersTruncated": "yes",
            "source": 5,
            "Tags": {},
        }
        schema_drift = {
            "sourceIp": None,
            "commonHeaders": {"replyTo": [], "to": 1, "subject": [1]},
        }
        mail = {
            **self.mail(),
            **self.mostly({}, wrong_types, schema_drift, {"commonHeaders": '{"a":1}'}),
        }
        fields = {
            "eventType": self.mostly(folder.title(), None, "Open ", 7),
            "mail": self.mostly(mail, None, '{"x":1}', [mail]),
            folder: self.mostly(self.payload(), None, "{}", "{x", [7], True),
            **self.mostly({}, {"EventType": "x"}, {"mail.sourceIp": 1}),
        }
        text = self.as_text(self.some_of(fields))
        return {
            "line_id": line_id,
            "folder": folder,
            "file_uri": self.choice(_URIS),
            "line_text": self.mostly(
                text, text[:-1], text[:40], f" {text}\r", *_INVALID_RECORDS
            ),
        }
