"""Tests for parsing raw lines from landing files. The malformed JSON is synthetic test data."""

import json
import random

from mailtrail.operators.conform import conform
from tests.support import make_df, record, collect_tuples

REJECT_REASON_CASES = {
    '{"send":{}}': None,
    ' { "send" : { "a" : "{" } }\r': None,
    '{"s\\u0065nd":{},"mail":7}': None,
    '{"send":{},"mail":{"destination":"not a list"}}': None,
    '{"open":[{"send":1}],"click":"x","send":{}}': None,
    '{"send":7,"send":{}}': None,
    '{"send":{}': "malformed",
    '{"send":{}} and more': "malformed",
    '{"send":{}}{"send":{}}': "malformed",
    '{"send":{}},{"send":{}}': "malformed",
    '[{"send":{}}]': "malformed",
    "{'send':{}}": "malformed",
    '{"send":{"a":NaN}}': "malformed",
    "null": "malformed",
    '{"send":{}},null]}': "malformed",
    '{"send":{}},{"send":{"a":1}}]} junk': "malformed",
    '{"send":{}},"other":null}}': "malformed",
    '{"send":{}},"other":{}': "malformed",
    '{"send":{}}},"other":{"a":{}': "malformed",
    '{"send":{}}},"_enclosed":{"a":{"send":{}}': "malformed",
    '{"name":"To","value":"a"},{"name":"Cc","value":"b"}]},"send":{}}': "malformed",
    "{}": "no_payload",
    '{"Send":{}}': "no_payload",
    '{"send":null,"open":{}}': "no_payload",
    '{"send":[{}]}': "bad_payload",
    '{"send":7}': "bad_payload",
    '{"send":{},"send":7}': "bad_payload",
    '{"send":""}': "bad_payload",
    '{"send":"{}"}': "bad_payload",
    '{"send":"{}","a\\"send":{}}': "bad_payload",
    '{"send":"{}}","mail":{"a":1,"send":{}}}': "bad_payload",
    '{"send":"\\u007b}"}': "bad_payload",
}


def make_lines_df(spark, lines, folder="send"):
    rows = (
        {"line_id": line_id, "folder": folder, "file_uri": "file", "line_text": text}
        for line_id, text in enumerate(lines)
    )
    return make_df(spark, "mail_lines", rows)


def reference_reject_reason(text):
    try:
        parsed = json.loads(text)
    except ValueError:
        return "malformed"
    if not isinstance(parsed, dict):
        return "malformed"
    if parsed.get("send") is None:
        return "no_payload"
    return None if isinstance(parsed["send"], dict) else "bad_payload"


def test_rejects_payload_with_trailing_content(spark):
    payloads = ['{"a":1}', '{"a":1},{"b":2}]}', '{"a":1},"b":{}', '{"a":1}}}']
    records_df = make_df(
        spark, "mail_records", (record(n, "open", p) for n, p in enumerate(payloads))
    )
    assert collect_tuples(conform(records_df), "event_data") == [(payloads[0],)]
