"""Small input tables covering edge cases. All names, pages and malformed payloads are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from hashlib import md5

NAN, INF = float("nan"), float("inf")
RUN_IDS = ["20260105_010000", "20260112_010000", "20260406_010000", "20260413_010000"]

FIELD_VALUES = {
    "title": [
        *(
            "Gate Valve 20mm",
            "GATE\xa0VALVE for the trade",
            "gate valve, brass",
            "LED Kit",
            "Mélange Yarn yarn",
        ),
        *('Steel\r\nPipe \\ "A" grade ', "🔥🔥 Pump", "पंप मोटर", " \t", "", None),
    ],
    "category": [
        *("textile-fabric", "Textile-Fabric", "industrial-machinery"),
        *("pipes/valves", "a=b%20*", "वस्त्र ", "007", "", None),
    ],
    "price_raw": [
        "₹1,25,000 / pc",
        "₹500 - ₹900",
        "₹2.5 Lakh",
        "-40",
        "1\xa0200",
        "₹0",
        "9" * 400,
        "Ask",
        "",
        None,
    ],
    "price": [
        0.99,
        1.0,
        1.25,
        2.5,
        999.99,
        1e3,
        69701.25,
        1e6,
        5e7,
        5e7 + 0.01,
        -4.0,
        0.0,
        INF,
        -INF,
        NAN,
        None,
        None,
    ],
    "currency": ["INR", "USD", "", None],
    "unit": ["kg", "", None],
    "moq": [1, 50, None],
    "supplier": [
        "Acme Ltd.",
        "ACME LTD",
        " Acme  Ltd.",
        "Borealis",
        "Cobalt & Co",
        "श्री",
        "***",
        "",
        None,
    ],
    "city": ["Pune", "pune", "\xa0Pune ", "Tōla", "New  Town", " ", "", None],
    "state": [
        "Goa",
        "\tDelhi\xa0",
        "delhi",
        "Kerala",
        "Assam",
        "Chhattisgarh",
        "",
        None,
    ],
    "location": [" Pune, Goa\n", "", None],
    "rating": [0.2, 1.0, 3.4, 4.6, 5.0, 7.0, INF, NAN, None],
    "response_rate_pct": [
        -1.0,
        0.0,
        60.0,
        78.0,
        79.0,
        80.0,
        81.0,
        95.0,
        100.5,
        101.0,
        900.0,
        INF,
        NAN,
        None,
    ],
    "response_time": ["Same day", None],
    "certification": ["LabPass", "", None],
    "years_in_business": [-1, 0, 3, 4, 7, 15, 16, None],
    "listed_date": [
        *("2025-12-31", "2026-01-15", "2026-03-01", "2031-01-01"),
        *("2026-02-30", "2026-3-7", "2026-01-15\n", "", None),
    ],
    "source": ["feed", "", None],
    "url": [
        *(f"https://shop.example/{i}" for i in range(400)),
        *[""] * 400,
        *[None] * 400,
    ],
}

HTML_PAGES = [
    '<div class="prd-card"><h2><a href="/a?x=1&amp;y=2">Gate <b>Valve</b>&nbsp;20mm</a></h2>'
    '<span class="price">&#8377;1,200</span><p class="supplier x"> Borealis </p></div>'
    '<div class="prd-card"><span class="loc">No title</span></div><li class="listing"><h3>Ignored</h3></li>',
    '<script>"<div class=prd-card>"</script><!-- <div class="prd-card"> --><LI class="listing">'
    '<A class="prd-name">LED Kit</A><a href="http://other.example/1">more</a><div class="Price">5</div></LI>',
    '<div class="prod-grid"><div class="prod-tile"><a title="a > b" href="HTTP://x">Pump</a>'
    '<span class=unit-price>₹0</span></div><div class="prod-tile"><h3>Cut<br>off</h3><span class="geo-loc">Pu',
    "<article><h2>No known cards</h2></article>",
    "",
]

JSON_FILES = [
    '[{"id": "a", "price": " 4.5 ", "moq": "5", "extra": {"id": 1}}, {"id": "a", "rating": null}, {}, {"price": 7}]',
    '[\n{"id": "b", "title": "", "price": "1,200.0", "price_raw": "₹9", "rating": "12d", "moq": 3000000000,\n'
    ' "response_rate_pct": "88%", "years_in_business": "3.5", "supplier": "", "city": " Pune ", "state": "Goa"}]',
    '[{"ID": "c", "price": "1e3", "rating": 9, "response_rate_pct": "+95", "moq": 5.0, "supplier": null}]',
    '[{"id": "d", "price": "NaN", "moq": -2, "years_in_business": 0}]',
    *(
        '[{"id": "e"}, 5]',
        '[{"id": "e"}, null]',
        '[{"id": "e"}] and more',
        '[{"id": "e"}, {"id":',
        '{"id": "e"}',
    ),
    *("[{'id': 'e'}]", "[]", "null", "", None),
]


def key(text):
    return md5(text.encode()).hexdigest()[:14]


def search_url(term, page):
    return f"https://dir.market.example/search?ss={term}&page={page}"


def listing(seq, id, run_id=RUN_IDS[0], **overrides):
    """Build a raw listing record that is valid for loading by default, then apply ``overrides``."""
    defaults = {
        "scraped_at": datetime(2026, 1, 5, 3, 30),
        "title": "Gate Valve",
        "supplier": "Borealis",
    }
    return {"seq": seq, "id": id, "run_id": run_id, **defaults, **overrides}


def make_fetch(fetch_id, url, html, **overrides):
    """Build a fetch record that defaults to a successful first attempt, then apply ``overrides``."""
    defaults = {
        "run_id": RUN_IDS[0],
        "category": "pipes/valves",
        "attempt": 1,
        "http_status": 200,
    }
    return {
        "fetch_id": fetch_id,
        "url": url,
        "html": html,
        "fetched_at": datetime(2026, 1, 5),
        **defaults,
        **overrides,
    }


def raw_listings(count=400):
    rng = random.Random(7)
    rows = [
        listing(
            seq,
            f"{rng.randrange(count // 3):04d}",
            rng.choice(RUN_IDS),
            scraped_at=datetime(2026, 3, 8)
            + timedelta(microseconds=rng.randrange(2 * 10**10)),
            **{field: rng.choice(values) for field, values in FIELD_VALUES.items()},
        )
        for seq in rng.sample(range(-50, 5 * count), count)
    ]
    listing_matching_page = listing(
        10**12, "1e5", title="Gate  Valve 20mm", category="pipes/valves", price=1000.0
    )
    return [*rows, rows[0] | {"seq": 10**10}, listing_matching_page]


def awkward_tables():
    """Return all input tables as lists of dicts. The last run is omitted from the run log."""
    api_payloads = [
        (
            '{"result": "success", "rates": {"USD": 1, "EUR": "0.5"}}',
            '[{"region": null, "area": 7}, 3]',
        ),
        ('[{"result": "success", "rates": {"USD": 2}}]', '{"region": "Lone"}'),
        (
            '{"result": "success", "rates": {"usd": 3, "EUR": 1.25e-2}}',
            '[{"timezones": ["A", "B"], "Region": "X"}]',
        ),
    ]
    keyword_responses = [
        (1, "gate valve", '[{"word": "old"}]'),
        (
            2,
            "gate valve",
            '[{"word": "tap"}, {"word": 5}, {"Word": "x"}, 7, {"word": null}, {"word": "tap"}]',
        ),
        (3, "gate valve", '[{"word": "cut'),
        (4, "gate valve", '[{"word": "trailing"}]]'),
        (5, "mélange yarn", '[{"word": "wool"}]'),
        (6, "mélange yarn", " [] "),
        (7, "pump", '{"word": "lone"}'),
        (8, "Pump", '[{"word": "wrong case"}]'),
        (9, "steel pipe", None),
        (
            10,
            "gate valve,",
            json.dumps([{"word": word} for word in ["", "é", "c", "d", "e", "f", "g"]]),
        ),
    ]
    late_fetched_at = datetime(2026, 4, 6)
    fetches = [
        make_fetch(1, search_url("valve", 1), HTML_PAGES[1], http_status=429),
        make_fetch(2, search_url("valve", 1), HTML_PAGES[0], attempt=2),
        make_fetch(3, search_url("valve", 1), HTML_PAGES[2], run_id=RUN_IDS[1]),
        make_fetch(
            4,
            search_url("valve", 2),
            HTML_PAGES[1],
            run_id=RUN_IDS[3],
            fetched_at=late_fetched_at,
        ),
        make_fetch(5, search_url("valve", 2), HTML_PAGES[2], http_status=302),
        make_fetch(6, search_url("valve", 3), HTML_PAGES[0]),
        make_fetch(
            7,
            search_url("100% yarn", 1),
            HTML_PAGES[2],
            run_id=RUN_IDS[2],
            fetched_at=late_fetched_at,
            category="textile-fabric",
        ),
        make_fetch(8, search_url("100% yarn", 2), HTML_PAGES[3]),
        make_fetch(9, search_url("100% yarn", 3), None),
        make_fetch(10, search_url("Valve", 1), HTML_PAGES[0], http_status=None),
        make_fetch(11, search_url("Valve", 2), HTML_PAGES[4]),
        make_fetch(12, search_url("unplanned", 1), HTML_PAGES[1]),
        make_fetch(13, search_url("unplanned", 2), HTML_PAGES[1], http_status=503),
    ]
    loaded_at = datetime(2026, 3, 8, 2, 30, 5, 999_999)
    return {
        "raw_listings": raw_listings(),
        "scrape_runs": [
            {
                "run_id": run_id,
                "started_at": datetime(2026, 1, 5 + i),
                "loaded_at": loaded_at + timedelta(days=i),
                "fx_payload": fx_payload,
                "country_payload": country_payload,
            }
            for i, (run_id, (fx_payload, country_payload)) in enumerate(
                zip(RUN_IDS, api_payloads)
            )
        ],
        "keyword_responses": [
            {
                "response_id": response_id,
                "phrase": phrase,
                "fetched_at": loaded_at,
                "payload": payload,
            }
            for response_id, phrase, payload in keyword_responses * 2
        ],
        "landed_files": [
            {
                "file_id": file_id,
                "run_id": RUN_IDS[0],
                "file_name": f"{file_id}.json",
                "payload": payload,
            }
            for file_id, payload in enumerate(JSON_FILES)
        ],
        "crawl_targets": [
            {"term": term, "category": "textile-fabric"}
            for term in ("valve", "valve", "Valve", "100% yarn")
        ],
        "seen_pages": [
            {"url_id": key(search_url("valve", 3))},
            {"url_id": key("no longer planned")},
        ],
        "fetched_pages": fetches + fetches[:5],
        "stored_suppliers": [
            {
                "supplier_id": key("Borealis"),
                "name": "Borealis",
                "rating": 4.0,
                "first_seen": date(2025, 1, 1),
            },
            {"supplier_id": "twin-1", "name": "Twin", "region": "West"},
            {"supplier_id": "twin-2", "name": "Twin"},
            {"supplier_id": "idle", "name": "Idle", "city": ""},
        ],
        "stored_products": [
            {
                "id": "0001",
                "title": "Kept",
                "price": 900.0,
                "price_bucket": "<1K",
                "supplier_id": key("Borealis"),
            },
            {
                "id": "0002",
                "title": "",
                "price": 2e3,
                "price_anomaly": True,
                "supplier_id": "twin-1",
                "price_usd": 1.5,
            },
            {
                "id": "s1",
                "title": "A",
                "price": NAN,
                "price_usd": 2.0,
                "category_label": "",
                "supplier_id": "twin-2",
            },
            {
                "id": "s2",
                "title": "B",
                "price": -5.0,
                "price_usd": NAN,
                "quality_score": NAN,
                "supplier_id": "gone",
            },
            {
                "id": "s3",
                "title": "C",
                "price_bucket": ">10L",
                "quality_score": 60.0,
                "region": "West",
            },
            {
                "id": "s4",
                "title": "D",
                "price": INF,
                "category_label": "Endless",
                "region": "East",
            },
        ],
    }
