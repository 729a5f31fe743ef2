"""Price periods and the price check against a plain walk over every day."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from kasaflow.operators.prices import batch_price_check, price_change_history
from rows import staging_rows

START = dt.datetime(2024, 1, 1)


def made_up_lines() -> list[dict]:
    """One item holds a third of all lines; some lines lack what is needed."""
    rng = random.Random(4)
    lines = []
    for _ in range(900):
        item = "hot" if rng.random() < 0.33 else f"I{rng.randrange(12)}"
        day = rng.randrange(60)
        lines.append(dict(itemcode=item, price=rng.choice([5.0, 5.0, 6.0 + day // 20, 0.0]), amount=rng.choice([1, -1, 0]),
                          date_=START + dt.timedelta(days=day, seconds=rng.randrange(86_400))))
    return lines + [dict(itemcode=None), dict(price=None), dict(date_=None)]


def price_by_day(lines: list[dict]) -> dict[str, dict]:
    """The price of every item on every day from its first to its last line."""
    seen = defaultdict(lambda: defaultdict(Counter))
    for line in lines:
        line = {"itemcode": "I1", "price": 10.0, "date_": START.replace(hour=9)} | line
        if None not in (line["itemcode"], line["price"], line["date_"]):
            seen[line["itemcode"]][line["date_"].replace(hour=0, minute=0, second=0)][line["price"]] += 1
    out = {}
    for item, days in seen.items():
        day, price, out[item] = min(days), None, {}
        while day <= max(days):
            if day in days:
                price = max(days[day].items(), key=lambda p: (p[1], p[0]))[0]
            out[item][day] = (price, days[day][price] if day in days else 0)
            day += dt.timedelta(days=1)
    return out


def test_periods_cover_every_day_once(spark):
    lines = made_up_lines()
    got, counted = defaultdict(dict), Counter()
    for r in price_change_history(staging_rows(spark, lines)).collect():
        counted[r.itemcode] += r.lines
        day = r.from_day
        while day <= r.to_day:
            assert day not in got[r.itemcode]
            got[r.itemcode][day] = r.price
            day += dt.timedelta(days=1)
        assert got[r.itemcode].get(r.from_day - dt.timedelta(days=1)) != r.price
    expected = price_by_day(lines)
    assert got == {item: {day: price for day, (price, _) in days.items()} for item, days in expected.items()}
    assert counted == {item: sum(n for _, n in days.values()) for item, days in expected.items()}


def test_incoming_lines_meet_the_price_in_force(spark):
    lines, rng = made_up_lines(), random.Random(5)
    expected, rows = {}, []
    known = price_by_day(lines)
    for i in range(400):
        item, day = rng.choice(["hot", "I1", "I2", "none"]), START + dt.timedelta(days=rng.randrange(-5, 90))
        price = rng.choice([5.0, 6.0, 0.0])
        rows.append(("f", i, item, day + dt.timedelta(hours=7), price))
        before = [d for d in known.get(item, {}) if d <= day]
        if before and known[item][max(before)][0] != price:
            in_force = known[item][max(before)][0]
            expected[i] = (in_force, price / in_force - 1 if in_force else None)
    rows += [("f", 900, None, START, 1.0), ("f", 901, "hot", None, 1.0), ("f", 902, "hot", START, None)]
    batch = spark.createDataFrame(rows, "file_name string, row_nr int, itemcode string, date_ timestamp_ntz, price double")
    got = batch_price_check(batch, price_change_history(staging_rows(spark, lines))).collect()
    assert {r.row_nr: (r.price_in_force, r.deviation) for r in got} == expected and len(expected) > 50
