"""Histories, funnels, margins and workloads on small made-up boards, against plain restatements."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from statistics import median

from tallyboard.operators import states, workload

T = dt.datetime(2026, 1, 10, 8)


def at(days):
    return T + dt.timedelta(days=days)


def exports(spark, rows):
    return spark.createDataFrame([(i, at(d), s, v) for i, d, s, v in rows], "item_id long, exported_at timestamp_ntz, deal_stage string, deal_value string")


def made_up_versions(seed=3, items=60):
    draw = random.Random(seed)
    rows = [(i, d, draw.choice(["Lead", " lead ", "Won", "LOST", "Proposal", None, ""]), draw.choice(["5", "7 lakh", "TBD", None]))
            for i in range(items) for d in sorted(draw.sample(range(0, 150, 7), draw.randint(1, 8)))]
    return rows + rows[::9]  # some rows landed twice


def test_history_does_not_depend_on_order_and_portions(spark, tmp_path):
    columns = ["deal_stage", "deal_value"]
    rows = made_up_versions(items=25)
    want, versions = [], defaultdict(dict)
    for i, d, s, v in rows:
        versions[i][d] = (s, v)
    for i, own in versions.items():
        begun = [(d, own[d]) for k, d in enumerate(sorted(own)) if k == 0 or own[sorted(own)[k - 1]] != own[d]]
        want += [(i, n, at(d), at(begun[n][0]) if n < len(begun) else None, *c) for n, (d, c) in enumerate(begun, 1)]
    random.Random(1).shuffle(rows)
    for part in (rows[:30], rows[30:50], rows[50:], rows):
        found = states.merge_history(spark, exports(spark, part), columns, str(tmp_path / "history"))
    assert found.columns == ["item_id", "state_no", "valid_from", "valid_to", *columns]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_a_late_export_splits_a_state(spark, tmp_path):
    path = str(tmp_path / "history")
    states.merge_history(spark, exports(spark, [(1, 0, "Lead", "5"), (1, 20, "Lead", "5")]), ["deal_stage"], path)
    found = states.merge_history(spark, exports(spark, [(1, 10, "Won", "5")]), ["deal_stage"], path).orderBy("state_no").collect()
    assert [(r["deal_stage"], r["valid_from"], r["valid_to"]) for r in found] == [("Lead", at(0), at(10)), ("Won", at(10), at(20)), ("Lead", at(20), None)]


def test_stage_funnel(spark):
    rows = made_up_versions()
    versions, stays, last = defaultdict(dict), defaultdict(list), {}
    for i, d, s, _ in rows:
        if (s or "").strip():
            versions[i][d] = s.strip().lower()
    for i, own in versions.items():
        begun = [d for k, d in enumerate(sorted(own)) if k == 0 or own[sorted(own)[k - 1]] != own[d]]
        last[i] = own[begun[-1]]
        for d, end in zip(begun, [*begun[1:], None], strict=True):
            stays[own[d]].append((i, None if end is None else end - d))
    want = {}
    for stage, own in stays.items():
        ended, items = [n for _, n in own if n is not None], {i for i, _ in own}
        want[stage] = (len(items), len(ended), median(ended) if ended else None, sum(last[i] == "won" for i in items), sum(last[i] == "lost" for i in items))
    found = states.stage_funnel(exports(spark, rows))
    assert found.columns == ["stage", "n_deals", "n_left", "median_days", "n_won", "n_lost"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == want


def test_open_value_bridge(spark):
    rows = made_up_versions() + [(900, 400, "Lead", "3")]  # months without exports in between
    money = {"5": 5, "7 lakh": 700000, "3": 3}
    versions = defaultdict(dict)
    for i, d, s, v in rows:
        state = (s or "").strip().lower()
        versions[i][at(d)] = (state if state in ("won", "lost") else "open", money.get(v, 0))
    months = [dt.datetime(2026 + m // 12, m % 12 + 1, 1) for m in range(15)]
    want, before = {}, {}
    for m, end in zip(months, months[1:], strict=False):
        now = {i: own[max(t for t in own if t < end)] for i, own in versions.items() if min(own) < end}
        sums = dict.fromkeys(["opening", "added", "reopened", "revalued", "won", "lost", "closing"], 0)
        sums["opening"] = sum(v for s, v in before.values() if s == "open")
        sums["closing"] = sum(v for s, v in now.values() if s == "open")
        for i, (s, v) in now.items():
            was, old = before.get(i, (None, 0))
            if s == "open":
                key = "added" if was is None else "revalued" if was == "open" else "reopened"
                sums[key] += v - old if key == "revalued" else v
            elif was == "open":
                sums[s] += old
        want[m] = (*map(float, sums.values()), sum(s == "open" for s, _ in now.values()))
        before = now
    found = {r[0]: tuple(r)[1:] for r in states.open_value_bridge(exports(spark, rows)).collect()}
    assert found == want


def test_won_deal_margin(spark):
    draw = random.Random(5)
    deals = [(i, draw.choice(["Acme", " acme", "Bolt", "", None]), draw.choice(["Won", "won", "Lead"]), draw.choice([None, 50.0, 20.0]),
              draw.choice([None, *map(at, range(8))])) for i in range(40)]
    work = [(i, draw.choice(["ACME", "bolt", "other", None]), draw.choice([None, 1.5, 4.0]), draw.choice([None, *map(at, range(-2, 9))])) for i in range(80)]

    def key(c):
        return (c or "").strip().lower() or None

    owned = defaultdict(list)
    for _, c, cost, start in work:
        own = [(-d[4].toordinal(), d[0]) for d in deals if key(c) and start and d[2].lower() == "won" and key(d[1]) == key(c) and d[4] and d[4].date() <= start.date()]
        owned[min(own)[1] if own else None].append(cost or 0)
    want = {i: (key(c), close, v, len(owned[i]), sum(owned[i]), None if v is None else v - sum(owned[i])) for i, c, s, v, close in deals if s.lower() == "won"}
    want[None] = (None, None, None, len(owned[None]), sum(owned[None]), None)
    found = workload.won_deal_margin(
        spark.createDataFrame(deals, "item_id long, client string, deal_stage string, deal_value double, close_date timestamp_ntz"),
        spark.createDataFrame(work, "item_id long, customer string, cost double, start_date timestamp_ntz"))
    assert found.columns == ["item_id", "client_key", "close_date", "deal_value", "n_work", "cost", "margin"]
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == want


def test_team_workload(spark):
    draw = random.Random(6)
    work = [(draw.choice(["North", "north", "", None]), draw.choice([None, *map(at, range(40))]), draw.choice([None, *map(at, range(60))]),
             draw.choice([None, 8.0, 21.5])) for _ in range(120)]
    days, weeks, rest = defaultdict(int), defaultdict(lambda: [0, 0.0]), defaultdict(lambda: [0, 0.0])
    for team, start, end, hours in work:
        team = team or None
        if not start or not end or start > end:
            rest[team][0] += 1
            rest[team][1] += hours or 0
            continue
        span = [start.date() + dt.timedelta(days=k) for k in range((end - start).days + 1)]
        for week in {d - dt.timedelta(days=d.weekday()) for d in span}:
            weeks[team, week][0] += 1
        for d in span:
            days[team, d] += 1
            weeks[team, d - dt.timedelta(days=d.weekday())][1] += (hours or 0) / len(span)
    want = {(t, dt.datetime.combine(w, dt.time())): (n, max(days[t, w + dt.timedelta(days=k)] for k in range(7)), round(h, 6)) for (t, w), (n, h) in weeks.items()}
    want |= {(t, None): (n, None, round(h, 6)) for t, (n, h) in rest.items()}
    found = workload.team_workload(spark.createDataFrame(work, "group_title string, start_date timestamp_ntz, end_date timestamp_ntz, hours double"))
    assert found.columns == ["team", "week", "n_orders", "peak_orders", "hours"]
    assert {(r[0], r[1]): (r[2], r[3], round(r[4], 6)) for r in found.collect()} == want


def test_amounts_stay_exact(spark):
    deals = spark.createDataFrame([(1, "a", "won", Decimal("0.3000"), T)], "item_id long, client string, deal_stage string, deal_value decimal(24,4), close_date timestamp_ntz")
    work = spark.createDataFrame([(i, "a", Decimal("0.1000"), T) for i in range(3)], "item_id long, customer string, cost decimal(24,4), start_date timestamp_ntz")
    assert workload.won_deal_margin(deals, work).where("item_id = 1").first()["margin"] == 0.0
