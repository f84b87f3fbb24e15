"""Edge-case input tables. All data, including the corrupted text, is synthetic."""

import random

from tests.builders import (
    court_rows,
    federal_case,
    file_rows,
    line_rows,
    make_response,
    response_rows,
    state_case,
)

MISSING = object()

NAMES = [
    None,
    "",
    " ",
    "NULL",
    "\\N",
    'Quote "this", please',
    "line\nbreak\r\nand\rreturn",
    "\ttab and trailing backslash\\",
    "#not a comment",
    "Café",
    "Café",
    "\U00020bb7島",
]
DATES = [
    None,
    "",
    "1850",
    " 1850 ",
    "1850-06",
    "1850-06\n",
    "1850-13",
    "1850-6-3",
    "1850-xx",
    "1850-",
    "1850/06/03",
    "1850-02-30",
    "18500601",
    "9999999999",
    "0000-01-01",
    "1582-10-10",
    "1900-02-29",
    "١٨٥٠",
    "about 1850",
    "2013-12-31",
    "2014-01-01",
    "2020-02-29",
    "2024-12-31",
    "2025-01-01",
]
COURTS = [None, "", "ca1", "CA1", "ca1 ", "ca9", "high", "～", "\U00020bb7"]
IDS = [
    "",
    " 7",
    "007",
    "r-7",
    "9007199254740993",
    "1234567890123456789",
    *map(str, range(12)),
]
YEARS = [None, -5, 0, 1800, 1801, 1850, 1851, 1855, 1860, 2020, 2101, 18500601]
MONTHS = [None, 0, 6, 7, 13]
LOAD_TIMES = [
    MISSING,
    None,
    "",
    20260101,
    "2026-01-02T03:04:05",
    "2026-01-02T03:04:05.5",
    "2026-02",
]
OTHER_PATHS = [
    "json/old/a.json",
    "json/a.JSON",
    "json/a.json\n",
    "Vol1/json/a.json",
    "a/json/a.json",
]
INVALID_RECORD_LINES = [
    "",
    " \t\r\n",
    " ",
    "null",
    "7",
    '"text"',
    '[{"id": 1}]',
    '{"id": 1',
    '{"id": 1} trailing',
    '{"id": 1}{"id": 2}',
    '{"id": 1}, {"id": 2}',
    '{"id": 1}]',
    "{'id': 1}",
    "<html>Gateway fault</html>",
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    choose = random.Random(7).choice

    def random_record(**choices) -> dict:
        values = {key: choose(options) for key, options in choices.items()}
        return {key: value for key, value in values.items() if value is not MISSING}

    def make_federal_record() -> dict:
        return random_record(
            id=[MISSING, None, True, 2.5, 3.0, 24739438.0, *range(6, 16), *IDS],
            ID=[MISSING, 99],
            date_created=[MISSING, 2020, "2020-12-31T23:30:00-08:00", *DATES],
            date_filed=[MISSING, None, *DATES[-6:]],
            case_name=[MISSING, ["a", 1], *NAMES],
            _source_court=[MISSING, "ca1", "ca9", *COURTS],
            _ingested_at=LOAD_TIMES,
        )

    def make_state_record() -> dict:
        court_labels = [MISSING, 5, *COURTS]
        dissent = {"type": "dissent"}
        court_info = random_record(
            slug=court_labels, name=[*court_labels, "High Court"]
        )
        return random_record(
            id=[MISSING, None, *range(8, 20), *IDS],
            name=[MISSING, False, *NAMES],
            decision_date=[
                MISSING,
                MISSING,
                1850,
                1850.0,
                "1855-07-01T00:00:00",
                *DATES,
            ],
            date=[MISSING, None, "1860-06"],
            court=[
                court_info,
                court_info,
                court_info,
                MISSING,
                None,
                "high",
                '{"slug": "x"}',
                [1],
            ],
            opinions=[
                MISSING,
                None,
                [],
                [{}],
                [dissent, None, 3],
                {"a": 1, "b": 2},
                "[1, 2]",
            ],
            casebody=[
                MISSING,
                None,
                "text",
                {"opinions": [1, dissent]},
                {"opinions": {"a": 1}},
            ],
            _source=[MISSING, MISSING, "stale"],
        )

    def make_stored_case() -> dict:
        return choose([state_case, federal_case])(
            choose(IDS),
            court=choose(COURTS),
            filing_date=choose(DATES),
            decision_date=choose(DATES),
            case_name=choose(NAMES),
            document_count=choose([0, 1, 1, 2, 5]),
            year=choose(YEARS),
            month=choose(MONTHS),
        )

    def make_records(factory, count: int) -> list:
        return [factory() for _ in range(count)]

    def make_page(next_url, *extra_items) -> dict:
        results = [*make_records(make_federal_record, 6), *extra_items]
        return {
            "count": 10 if next_url else "ten",
            "next": next_url,
            "results": results,
        }

    stored_cases = make_records(make_stored_case, 300)
    stored_cases += stored_cases[:30] + [
        state_case(3, source=""),
        state_case(3, source="a/b", jurisdiction=""),
    ]
    federal_lines = make_records(make_federal_record, 250)
    state_lines = make_records(make_state_record, 200)
    files = {
        "vol2/json/a.json": make_state_record(),
        "vol2/json/b.json": {
            "cases": [*make_records(make_state_record, 20), None, '{"id": 1}', {}]
        },
        "vol2-copy/json/a.json": make_records(make_state_record, 20),
        "vol10/json/a.json": [[], 3, *make_records(make_state_record, 20)],
        "vol10/json/.json": ' \n{\n  "id": 1\n}\r\n',
        "vol/json/empty-object.json": {},
        "vol3/json/empty-array.json": [],
        "vol3/json/empty-cases.json": {"cases": []},
        "vol3/json/null-cases.json": {"cases": None},
        "vol3/json/text-cases.json": {"cases": "[{}]", "id": 1},
        "vol3/json/unreadable.json": None,
        "vol3-copy/json/empty-array.json": [],
        "vol3-copy/json/unreadable.json": None,
        **{f"vol4/json/{i}.json": text for i, text in enumerate(INVALID_RECORD_LINES)},
        **dict.fromkeys(OTHER_PATHS, make_state_record()),
    }
    responses = [
        make_response({"detail": "Too many requests"}, status=429),
        make_response(make_page("/list?cursor=b", None, 4, {})),
        make_response(make_page(None), minute=59),
        make_response(make_page("/list?cursor=c"), "/list?cursor=b", minute=60),
        make_response(make_page("/list?cursor=b"), "/list?cursor=c", minute=-90_000),
        make_response(make_page("/list?cursor=lost"), court="ca9"),
        make_response(make_page(None), "/list?cursor=lost", status=None, court="ca9"),
        make_response(make_page(None), "/list?cursor=beyond", court="ca9"),
        make_response(make_page(""), court=""),
        make_response({"next": 5, "results": []}, pull_id=2),
        make_response(make_page(None), "/list?cursor=only", pull_id=3),
        make_response(make_page(None), status=502, pull_id=4),
        *[
            make_response(body, pull_id=4)
            for body in [None, {"results": None}, {}, *INVALID_RECORD_LINES]
        ],
    ]
    return {
        "court_metadata": stored_cases,
        "federal_lines": line_rows([*federal_lines, *federal_lines[:20], {}])
        + line_rows(INVALID_RECORD_LINES, 1000, "broken.jsonl"),
        "state_lines": line_rows(
            [*state_lines, *state_lines[:20], {}, *INVALID_RECORD_LINES]
        ),
        "state_files": file_rows(files),
        "federal_pages": response_rows(responses),
        "federal_courts": [
            *court_rows("ca1", "ca9", "idle"),
            {"court": "high", "tier": "district", "configured": False},
        ],
    }
