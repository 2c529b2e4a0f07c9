import random

import pytest

from tessera.plans import fraud, money_trail

ROW = "type string, nameOrig string, nameDest string, step int, isFraud int, amount double"


def trail(spark, rows):
    got = money_trail.follow_money(spark.createDataFrame(rows, ROW))
    return {r["account_id"]: (r["first_step"], r["hops"], pytest.approx(r["cashed_out"])) for r in got.collect()}


def followed(rows):
    """Every (account, hour) that money can be at, breadth first."""
    transfers = [r for r in rows if r[0] == "TRANSFER"]
    hops, now, layer = {}, {(r[2], r[3]) for r in transfers if r[4] == 1}, 1
    while now:
        hops |= {place: layer for place in now}
        now = {(r[2], r[3]) for account, hour in now for r in transfers if r[1] == account and r[3] >= hour} - set(hops)
        layer += 1
    accounts = {account: min(hour for a, hour in hops if a == account) for account, _ in hops}
    return {a: (first, min(h for (b, _), h in hops.items() if b == a),
                sum(r[5] for r in rows if r[0] == "CASH_OUT" and r[1] == a and r[3] >= first)) for a, first in accounts.items()}


def test_money_moves_on_at_the_same_hour_or_later(spark):
    rows = [("TRANSFER", "a", "b", 5, 1, 9.0), ("TRANSFER", "b", "c", 5, 0, 9.0), ("TRANSFER", "c", "d", 4, 0, 9.0),
            ("CASH_OUT", "c", "x", 4, 0, 1.0), ("CASH_OUT", "c", "x", 5, 0, 2.0), ("CASH_OUT", "c", "x", 5, 0, 3.0)]
    assert trail(spark, rows) == {"b": (5, 1, 0.0), "c": (5, 2, 5.0)}


@pytest.mark.parametrize("seed", range(3))
def test_equals_following_every_transfer(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice(["TRANSFER", "TRANSFER", "CASH_OUT"]), f"a{rng.randrange(25)}", f"a{rng.randrange(25)}", rng.randrange(12),
             int(rng.random() < 0.05), float(rng.randrange(100))) for _ in range(90)]
    assert trail(spark, rows) == followed(rows)


def test_tables(spark, odd):
    clean = fraud.cleaned(spark, odd)
    rows = [tuple(r) for r in clean.select("type", "nameOrig", "nameDest", "step", "isFraud", "amount").collect()]
    assert trail(spark, rows) == followed(rows)


def test_no_frauds(spark):
    assert trail(spark, [("TRANSFER", "a", "b", 5, 0, 9.0)]) == {} == trail(spark, [])
