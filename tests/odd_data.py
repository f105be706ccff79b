"""Generate edge-case tables with many ties, nulls, key collisions and boundary values.

All values, including the malformed lines and titles, are synthetic.
"""

import json
import random
import unicodedata
from datetime import datetime, timedelta, timezone

from tests.builders import START, entry, event, event_timestamp_at

DAY = 86_400

# Ascending by code point, but descending in UTF-16.
CODE_POINT_ORDERED_STRINGS = ("\uff5e", "\U0001f600")

# Client "1" with login "23" collides with client "12" with login "3" on the user key.
# Session IDs 23 and 3 cause the same collision on the session key.
CLIENTS = ["hot"] * 6 + [
    "1",
    "12",
    "a",
    "b",
    "c",
    "d",
    "",
    *CODE_POINT_ORDERED_STRINGS,
    None,
]
LOGINS = [None, None, None, "", "23", "3", "a"]
SESSIONS = [START] * 4 + [
    START + 30 * DAY,
    START + 30 * DAY + 1,
    START - 5,
    3,
    23,
    -1,
    2**62,
    None,
]
DAYS = [0, 0, 0, 0, 7, 12, 14, 24, 25, -28]
SECONDS = [0, 0, 0.000001, 1, 59.999999, 60, 1800, 1800.000001, 3600, 3600.000001, 7300]
NAMES = ["page_view"] * 9 + [
    *(
        "calc/run",
        "calc/run",
        "calc/",
        "counsel/chat",
        "detail/button",
        "detail/button/more",
    ),
    *(
        "scroll",
        "click",
        "click/cta",
        "Page_View",
        "pageXview",
        "/calc/run",
        "app_error",
        "",
        None,
    ),
]
TITLES = [
    *(
        "홈>암>상세",
        "홈>암>상세",
        "홈 > 암 > 상세 > 보장 > 특약",
        "홈>\u3000치아\u00a0>상세",
        "홈>연금>상세",
    ),
    *(
        "홈>암>청약진행>1.1약관",
        "홈>암>청약진행>01.02 정보\t",
        "홈>치아>청약진행>10.12결제",
    ),
    *(
        "홈>암>청약진행>5.1가입완료",
        "홈>암>청약진행>5.1가입완료",
        "홈>치아>가입완료",
        "가입완료",
    ),
    *(
        "홈 > 암 > 청약진행 > 1.1약관",
        "홈>암>청약진행>2.확인",
        "홈>암>청약진행>3.2",
        "홈>암>청약진행",
    ),
    *(
        "홈>암>청약진행>1.2줄\n",
        "홈>암>청약진행>1.2a\rb",
        "홈>암>청약진행>0000000001.1긴",
    ),
    *(
        "홈>암>청약진행>１.１전각",
        "홈>>청약진행>1.1약관",
        "청약진행",
        "상세",
        "홈> >상세",
        "홈>암>",
    ),
    *("홈", "", ">", "\t홈\u2003", "\u200b홈", "100% 환급", None),
    unicodedata.normalize("NFD", "홈>암>상세"),
]
URLS = [
    *(
        "https://x.example/",
        "https://x.example",
        "/",
        "https://x.example/a",
        "https://x.example/a",
    ),
    *(
        "https://x.example/a?utm_source=seek&b=1",
        "https://x.example/a/b#?utm_source=no",
        "/a/b/c/",
    ),
    *("http://x.example/a//b/c/d/e/?x=1&utm_source=", "https://x.example/a!"),
    *(
        "https:///a",
        "/a\nb?utm_source=a\nb",
        "/?xutm_source=1?utm_source=2",
        "app://home/a",
    ),
    *("/s?q=a+b", "/s?p=2&q=a%20%20b+", "/s?q=%EC%95%94", "/s?q=+"),
    *("HTTPS://X.EXAMPLE/A", "?q=1", "#top", "", None),
]
REFERRERS = [
    "https://Seek.example:8/x",
    "app://ÄB?c",
    "://",
    "seek.example",
    "a://b://c",
    None,
]
DATES = ["20251025"] * 3 + [
    *(
        "20251026",
        "20250901",
        "20251101",
        "20250230",
        "2025-10-25",
        "20251025\n",
        "",
        None,
    ),
]
VALUES = [
    "1",
    "0",
    "true",
    "",
    "seek",
    "(not set)",
    "50,000",
    "9" * 19,
    *CODE_POINT_ORDERED_STRINGS,
    None,
]
PROPERTIES = [
    *("up_mid", "up_platform_Channel", "up_age", "up_gender", "ep_findprod_Age"),
    *(
        "ep_findprod_Gender",
        "ep_insu_GrtAmount",
        "ep_insu_Period",
        "ep_insu_prodType",
        "UP_AGE",
    ),
]
MALFORMED_LINES = [
    *(None, "", " \t\r", "\u3000", "null", "[]", "12", '"{}"', "{", "{}", "not json"),
    *('{"event_timestamp":1} x', '{"event_timestamp":1}{}', '{"event_timestamp":1},{}'),
    *('{"event_timestamp":1}]', "{'event_timestamp':1}", '{"Event_Timestamp":1}'),
    *(
        '{"event_timestamp":1.5}',
        '{"event_timestamp":true}',
        '{"event_timestamp":"soon"}',
    ),
    *('{"event_timestamp":null}', '{"event_timestamp":[1]}'),
    '{"event_timestamp":9223372036854775808}',
    *(
        ' {"event_timestamp":\n"-5"} ',
        '{"event_timestamp":1,"event_params":"[]","event_name":"x"}',
    ),
    '{"event_timestamp":1,"device":[],"event_params":[1,null,{"key":"page_title","value":"x"}]}',
    '{"event_params":{"key":"a"},"device":"x","user_pseudo_id":"p","event_timestamp":2}',
]
SHARDS = [
    *(
        "events_20250826",
        "events_20250827",
        "events_20250830",
        "events_intraday_20250830",
    ),
    *("events_intraday_20250831", "events 2025+08%31=x", ""),
]


def generate_tables(seed: int, size: int = 900) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    events = [_random_event(rng) for _ in range(size)]
    events += rng.sample(events, size // 20)
    new_events = [_random_event(rng) for _ in range(size // 2)]
    feed = new_events + rng.sample(new_events, 20) + rng.sample(events, 20)
    feed += [{**row, "user_pseudo_id": "newcomer"} for row in new_events[:10]]
    events += [
        {**new_events[n], "user_pseudo_id": f"loner{n}", "user_id": None}
        for n in range(30)
    ]
    purchases = [
        event(
            rng.choice(CLIENTS),
            rng.choice(SECONDS),
            name,
            title="홈>암>청약진행>5.1가입완료",
        )
        for name in ("calc/run", "page_view") * 15
    ]
    feed += purchases
    events += purchases[:20]
    rng.shuffle(feed)
    base_received_at = datetime.fromtimestamp(START + 3600, timezone.utc)
    lines = MALFORMED_LINES + [
        json.dumps(e, ensure_ascii=rng.random() < 0.5) for e in events[:60]
    ]
    return {
        "tracked_events": events,
        "event_feed": [
            {
                "delivery_id": n,
                "received_at": base_received_at + timedelta(days=rng.choice(DAYS)),
                **row,
            }
            for n, row in enumerate(feed)
        ],
        "shard_lines": [
            {"line_id": n, "shard_name": rng.choice(SHARDS), "json_line": line}
            for n, line in enumerate(lines)
        ]
        + [{"line_id": -1, "shard_name": "events_20250828", "json_line": None}],
        "metric_patterns": _to_dicts(
            ("metric", "name_pattern", "title_pattern"),
            ("everything", None, None),
            ("view", "page\\_view", None),
            ("loose_view", "page_view", "%"),
            ("one_more", None, "%1.2줄_"),
            ("percent", None, "100\\%%"),
            ("unnamed", "", None),
            ("nothing", "\\\\", None),
        ),
        "attribute_plan": _to_dicts(
            ("attribute_name", "bag", "bag_key", "slot"),
            ("session_id", "event_params", "ga_session_id", "int_value"),
            ("session_text", "event_params", "ga_session_id", "string_value"),
            ("age", "user_properties", "up_age", "string_value"),
            ("age_again", "user_properties", "up_age", "string_value"),
            ("never_sent", "user_properties", "up_grade", "string_value"),
            ("unknown_bag", "items", "up_age", "string_value"),
            ("unknown_slot", "user_properties", "up_age", "double_value"),
        ),
    }


def _to_dicts(columns: tuple[str, ...], *rows: tuple) -> list[dict]:
    return [dict(zip(columns, row)) for row in rows]


def _random_event(rng: random.Random) -> dict:
    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def make_string_struct(*field_names):
        return maybe_null({name: rng.choice(VALUES) for name in field_names})

    def make_entries(*pairs):
        entries = [entry(*pair) for pair in pairs if rng.random() < 0.9]
        noise_entries = [
            None,
            entry(None, "x"),
            entry(None, 1),
            {"key": pairs[0][0], "value": None},
        ]
        noise_entries += [entry(rng.choice(pairs)[0], rng.choice(["7", 7]))]
        for _ in range(rng.choice([0, 0, 0, 0, 1, 2])):
            entries.insert(rng.randint(0, len(entries)), rng.choice(noise_entries))
        return maybe_null(entries)

    timestamp = event_timestamp_at(rng.choice(DAYS) * DAY + rng.choice(SECONDS))
    campaign = make_string_struct(
        "source", "medium", "campaign_name", "content", "term"
    )
    return {
        "event_date": rng.choice(DATES),
        "event_timestamp": maybe_null(rng.choice([timestamp] * 40 + [0, -1_500_000])),
        "event_name": rng.choice(NAMES),
        "user_pseudo_id": rng.choice(CLIENTS),
        "user_id": rng.choice(LOGINS),
        "platform": rng.choice(["WEB", "IOS", None]),
        "is_active_user": rng.choice([True, False, False, None]),
        "device": make_string_struct("operating_system"),
        "traffic_source": make_string_struct("source", "medium", "name"),
        "session_traffic_source_last_click": maybe_null({"manual_campaign": campaign}),
        "event_params": make_entries(
            ("ga_session_id", rng.choice(SESSIONS)),
            ("ga_session_number", rng.choice([1, 2, -3, None])),
            ("page_title", rng.choice(TITLES)),
            ("page_location", rng.choice(URLS)),
            ("page_referrer", rng.choice(REFERRERS)),
            ("session_engaged", rng.choice(["0", "0", "1", "true"])),
            ("ep_event_Label", rng.choice(["", "x", None])),
        ),
        "user_properties": make_entries(
            *((key, rng.choice(VALUES)) for key in rng.sample(PROPERTIES, 5))
        ),
    }
