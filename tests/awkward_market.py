"""A small market dataset covering every edge case that the inputs allow. All names and text are synthetic,
and the malformed dates, numbers and vendor replies are intentional."""

import json
import math
import random
from datetime import date, datetime, time, timedelta

from barsmith.schemas import DAILY_SCHEMA, MEASURES, NUMBER, TABLE_SCHEMAS

MALFORMED_CODES = [
    "",
    "6",
    "600001.sh",
    "600001.SH ",
    "30000.SZ ",
    "600002.SHXX",
    "60000😀.SH",
    '60"0\\3.SH',
    "#60004.SH",
]
OTHER_BOARD_CODES = [
    "688001.SH",
    "830001.BJ",
    "900001.SH",
    "430001.BJ",
    "T00001.SH",
    "700001.SH",
]
CODES = (
    [f"{board}{number:04d}.SH" for board in ("60", "00", "30") for number in range(10)]
    + MALFORMED_CODES
    + OTHER_BOARD_CODES
)
FLOODING = "600000.SH"
CONSTANT = "600001.SH"
TWINS = ("600002.SH", "600003.SH", "600004.SH")

BAD_DATES = [None, "", "0", "20110230", "20121301", "00000101", "2011-03-04", "2011034"]
BAD_DATES += ["20110304\n", " 20110304", "２０１１０３０４"]
BAD_ISO_DATES = [
    None,
    "",
    "2012-02-30",
    "20120301",
    "2012-3-1",
    "2012-03-01 ",
    "2012-03-01T00",
]
BAD_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -1.5]
TEXTS = [
    None,
    "",
    " ",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "tab\t",
    "two\nlines",
    "cr\rlf\r\n",
    " padded ",
]
TEXTS += ["😀", "null", '""']
NAMES = ["Alpha"] * 6 + [
    "Beta",
    "Best",
    "ＳＴ Wide",
    "ST Gamma",
    "*ST Eta",
    "FIRST",
    "",
    None,
]
INDUSTRIES = ["Steel"] * 5 + ["steel", "Food", "Food", "(none)", "", None]
FILES = [
    f"merged_stocks_data_{suffix}"
    for suffix in ("20120229.csv", "20120314.csv", "20120399.csv", "20120314.csv.bak")
]
DAYS = [date(2009, 12, 28) + timedelta(offset) for offset in range(10)]
DAYS += [date(2011, 1, 1) + timedelta(offset) for offset in range(0, 442, 2)]


def generate_edge_case_market(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "daily_quotes": _generate_quotes(rng)
        + _generate_early_single_code_quotes(random.Random(seed)),
        "fundamentals": _generate_fundamentals(rng),
        **{
            name: _generate_reference_feed(rng, name)
            for name in ("listings", "company_profiles", "name_changes", "ipos")
        },
        "bar_store": _generate_stored_bars(rng),
        "bar_files": _generate_bar_lines(rng),
        "history_lines": _generate_history_lines(rng),
        "vendor_replies": _replies(rng)
        + _generate_later_history_pulls(random.Random(seed)),
    }


def _maybe_corrupt(rng: random.Random, value, bad_values: list, chance: float):
    return rng.choice(bad_values) if rng.random() < chance else value


def _assign_ids(
    rng: random.Random, rows: list[dict], id_column: str = "row_id"
) -> list[dict]:
    rng.shuffle(rows)
    rows_with_ids = [
        {**row, id_column: 7 * index - 20} for index, row in enumerate(rows)
    ]
    rng.shuffle(rows_with_ids)
    return rows_with_ids


def _generate_measures(
    rng: random.Random, pct_chg: float | None = None, chance: float = 0.03
) -> dict:
    return_pct = (
        rng.choice([0.0, 9.9, -9.9, 10.0] + [round(rng.gauss(0, 3), 4)] * 8)
        if pct_chg is None
        else pct_chg
    )
    pre_close = rng.choice([10.0, 10.0, 10.125, 10.25])
    close = round(pre_close * (1 + return_pct / 100), 3)
    values = [
        pre_close,
        close + 2,
        close - 2,
        close,
        pre_close,
        round(close - pre_close, 3),
        return_pct,
        5.0,
        rng.randint(1, 30) / 4,
    ]
    return {
        name: _maybe_corrupt(rng, value, BAD_NUMBERS + [-100.0], chance)
        for name, value in zip(MEASURES, values)
    }


def _generate_quotes(rng: random.Random) -> list[dict]:
    rows = []
    market_returns = {day: round(rng.gauss(0, 2), 4) for day in DAYS}
    for code in CODES[:-1]:
        is_clean = code in (CONSTANT, *TWINS)
        for day in (
            DAYS
            if is_clean
            else DAYS[
                rng.choice([0, 0, 0, 50, 180]) : rng.choice([None, None, None, 200])
            ]
        ):
            return_pct = (
                1.1
                if code == CONSTANT
                else market_returns[day] if code in TWINS else None
            )
            if code.startswith("00"):
                return_pct = round(market_returns[day] + rng.gauss(0, 2), 4)
            for _ in range(
                1
                if is_clean
                else 20 if code == FLOODING else rng.choice([0, 1, 1, 1, 1, 1, 1, 2])
            ):
                pull_date = day + timedelta(rng.choice([0, 0, 0, 1, -1, 90]))
                rows.append(
                    {
                        "ts_code": code,
                        "trade_date": _maybe_corrupt(
                            rng, f"{day:%Y%m%d}", BAD_DATES, 0 if is_clean else 0.02
                        ),
                        "pulled_at": datetime.combine(
                            pull_date,
                            rng.choice([time.min, time(2, 30), time(17), time.max]),
                        ),
                        **_generate_measures(rng, return_pct, 0 if is_clean else 0.03),
                    }
                )
    rows = _assign_ids(rng, rows)
    return rows + rng.choices(rows, k=300)


def _generate_early_single_code_quotes(rng: random.Random) -> list[dict]:
    """Generate quotes for one code on days when no other code trades, extending the calendar past a trading year."""
    days = [datetime(2010, 6, 1) + timedelta(offset) for offset in range(50)]
    keys = [
        {"row_id": -day.toordinal(), "trade_date": f"{day:%Y%m%d}", "pulled_at": day}
        for day in days
    ]
    return [{**key, "ts_code": "600099.SH", **_generate_measures(rng)} for key in keys]


def _generate_row(rng: random.Random, table: str, code: str) -> dict:
    row = {}
    for field in TABLE_SCHEMAS[table]:
        if field.name.endswith("_date"):
            row[field.name] = _maybe_corrupt(
                rng, f"{rng.choice(DAYS[::12]) - timedelta(1):%Y%m%d}", BAD_DATES, 0.2
            )
        elif field.dataType == NUMBER:
            row[field.name] = _maybe_corrupt(
                rng,
                rng.choice([1.5, 2.5, round(rng.lognormvariate(1, 2), 2)]),
                BAD_NUMBERS,
                0.1,
            )
        elif field.name in ("chairman", "manager", "act_name"):
            row[field.name] = _maybe_corrupt(
                rng, f"Person {rng.randrange(150)}", [None, "", " ", FLOODING], 0.2
            )
        elif field.dataType.typeName() == "string":
            row[field.name] = rng.choice(NAMES if field.name == "name" else TEXTS)
    return {**row, "ts_code": code}


def _generate_fundamentals(rng: random.Random) -> list[dict]:
    rows = []
    for code in CODES[:8] + CODES[9:]:
        industry = "Steel" if code in (CONSTANT, *TWINS) else rng.choice(INDUSTRIES)
        for day in DAYS[::9] + rng.choices(DAYS[::9], k=4):
            trade_date = _maybe_corrupt(
                rng, f"{day:%Y%m%d}", BAD_DATES, 1 if code == "300009.SH" else 0.05
            )
            area = _maybe_corrupt(
                rng, rng.choice(["North", "South", "(all)"]), [None, ""], 0.1
            )
            rows.append(
                {
                    **_generate_row(rng, "fundamentals", code),
                    "trade_date": trade_date,
                    "industry": industry,
                    "area": area,
                }
            )
    return _assign_ids(rng, rows)


def _generate_reference_feed(rng: random.Random, table: str) -> list[dict]:
    return _assign_ids(
        rng,
        [
            _generate_row(rng, table, code)
            for code in rng.choices(CODES, k=250 if table == "name_changes" else 80)
        ],
    )


def _generate_bar_key(rng: random.Random) -> tuple:
    cycle = rng.choice(
        ["daily"] * 6
        + ["weekly", "weekly", "monthly", "Weekly", "weekly ", "", "semiannually"]
    )
    period_ends = [
        date(2012, 2, 17),
        date(2012, 2, 24),
        date(2012, 1, 31),
        date(2012, 2, 29),
    ]
    return (
        rng.choice(CODES[5:]),
        rng.choice(DAYS[-30:-11] if cycle == "daily" else period_ends),
        cycle,
    )


def _generate_stored_bars(rng: random.Random) -> list[dict]:
    keys = sorted({_generate_bar_key(rng) for _ in range(900)})
    return [
        {
            "ts_code": code,
            "trade_date": day,
            "cycle": cycle,
            **_generate_measures(rng, 0.0),
        }
        for code, day, cycle in keys
    ]


def _generate_bar_lines(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(1500):
        code, day, cycle = _generate_bar_key(rng)
        key = {
            "ts_code": _maybe_corrupt(rng, code, [None], 0.02),
            "trade_date": _maybe_corrupt(rng, day.isoformat(), BAD_ISO_DATES, 0.05),
            "cycle": _maybe_corrupt(rng, cycle, [None], 0.02),
        }
        rows.append(
            {"file_name": rng.choice(FILES), **key, **_generate_measures(rng, 0.0)}
        )
    rows.append(
        {
            "file_name": "merged_stocks_data_20120301.csv",
            "ts_code": "only a rejected line",
        }
    )
    return _assign_ids(rng, rows, "line_id")


def _generate_history_lines(rng: random.Random) -> list[dict]:
    edge_case_numbers = [
        "",
        "",
        "",
        "1e2",
        "+.5",
        "5.",
        "--",
        "NaN",
        "Infinity",
        "1e999",
        " 1",
        "1d",
        "0x10",
        "１",
    ]
    header = ",".join(DAILY_SCHEMA.names)
    lines = []
    for name in FILES:
        is_converted = name == FILES[0]
        lines.append(
            (
                name,
                header + ",cycle" if is_converted else "any first line is the header",
            )
        )
        for _ in range(400):
            code, day, cycle = _generate_bar_key(rng)
            cells = [
                code,
                _maybe_corrupt(
                    rng,
                    day.isoformat() if is_converted else f"{day:%Y%m%d}",
                    ["", "20120230", "2012-3-1"],
                    0.05,
                ),
            ]
            cells += [
                _maybe_corrupt(rng, str(value), edge_case_numbers, 0.04)
                for value in _generate_measures(rng, chance=0).values()
            ]
            text = ",".join(cells + [cycle] * is_converted)
            lines.append(
                (
                    name,
                    _maybe_corrupt(
                        rng, text, ["", header, text + ",", "600000.SH", " "], 0.08
                    ),
                )
            )
    return [
        {"line_id": 3 * index, "file_name": name, "line_text": text}
        for index, (name, text) in enumerate(lines)
    ][::-1]


def _generate_reply_body(
    rng: random.Random, fields: list[str], item_count: int
) -> str | None:
    values = [
        "20120301",
        20120302,
        "20120230",
        1.25,
        "2.5",
        7,
        "1e3",
        None,
        "",
        "n/a",
        "NaN",
        True,
        "名字",
    ]
    fields = rng.sample(fields, len(fields) - rng.choice([0, 0, 1]))
    items = [
        _maybe_corrupt(
            rng, rng.choices(values, k=len(fields)), [[], None, ["short"]], 0.1
        )
        for _ in range(item_count)
    ]
    body = json.dumps({"fields": fields, "items": items}, ensure_ascii=False)
    malformed_bodies = [
        None,
        "",
        "null",
        "[]",
        f"[{body}]",
        body[:-1],
        body[:25],
        body + "x",
        '{"fields": []}',
        '{"fields": 1, "items": []}',
    ]
    return _maybe_corrupt(rng, body, malformed_bodies, 0.2)


def _replies(rng: random.Random) -> list[dict]:
    rows = []
    for pull_id in (1, 2):
        for code in rng.choices([*CODES, None], k=70):
            rows.append(
                {
                    "pull_id": pull_id,
                    "endpoint": "daily",
                    "ts_code": code,
                    "body": _generate_reply_body(
                        rng, DAILY_SCHEMA.names, rng.randrange(4)
                    ),
                }
            )
    for pull_id in range(2, 14):
        for offset in [0, 0, 5, 5, 10, 10, 15, 15, 20, 3, -5, None]:
            body = _generate_reply_body(
                rng,
                ["ts_code", "name", "ann_date", "change_reason"],
                0 if offset == 15 else rng.randint(1, 5),
            )
            limit = rng.choice([5, 5, 5, 5, 5, 3, 0, None])
            rows.append(
                {
                    "pull_id": pull_id,
                    "endpoint": "name_changes",
                    "page_offset": offset,
                    "page_limit": limit,
                    "body": body,
                }
            )
    # The timestamps span the hour skipped at the start of daylight saving time.
    called_at = datetime(2012, 3, 11, 1, 45)
    for row in rows:
        called_at += timedelta(seconds=rng.choice([0, 10, 20, 30, 60, 60.000001]))
        row.update(
            called_at=called_at,
            error_text=_maybe_corrupt(
                rng, None, ["timeout", ""], 0.4 if row["pull_id"] == 1 else 0.1
            ),
        )
    return _assign_ids(rng, rows, "call_id")


def _generate_later_history_pulls(rng: random.Random) -> list[dict]:
    """Generate three pulls that restate the same quotes: two on one day, and one with a lower id on the next."""
    calls = [
        (pull_id, day, code)
        for pull_id, day in ((21, 12), (22, 12), (20, 13))
        for code in CODES
    ]
    return [
        {
            "call_id": -1000 - index,
            "pull_id": pull_id,
            "endpoint": "daily",
            "ts_code": code,
        }
        | {
            "called_at": datetime(2012, 3, day),
            "body": _generate_reply_body(rng, DAILY_SCHEMA.names, 8),
        }
        for index, (pull_id, day, code) in enumerate(calls)
    ]
