import datetime as dt
import random

import pytest

from tessera.streaming import lots
from tests.compare import assert_matches_sql

TRADE = "symbol string, trade_type string, trade_id string, event_timestamp timestamp, price double, volume int"


def trade(minute, side, volume, price=1.0, symbol="A", name=None):
    return symbol, side, name or f"{side}{minute}", dt.datetime(2026, 3, 2, 9, minute), price, volume


def matches(spark, rows, **options):
    got = lots.match_lots(spark.createDataFrame(rows, TRADE), **options).collect()
    return sorted((r["symbol"], r["buy_trade_id"], r["sell_trade_id"], r["shares"], r["profit"]) for r in got)


def share_by_share(rows):
    """Every single share in a list, paired by its place."""
    found = {}
    for symbol in {r[0] for r in rows}:
        bought, sold = ([r for r in sorted(rows, key=lambda r: (r[3], r[2])) if r[0] == symbol and r[1] == side for _ in range(r[5])]
                        for side in ("BUY", "SELL"))
        for b, s in zip(bought, sold):
            shares, _ = found.get((symbol, b[2], s[2]), (0, 0))
            found[symbol, b[2], s[2]] = shares + 1, (shares + 1) * (s[4] - b[4])
    return sorted((*k, *v) for k, v in found.items())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(lots.trade_lot_matches_job(spark, data_dir), data_dir, lots.TRADE_LOT_MATCHES_SQL)


def test_first_bought_is_sold_first(spark):
    rows = [trade(1, "BUY", 10, 2.0), trade(2, "BUY", 5, 3.0), trade(3, "SELL", 12, 4.0)]
    assert matches(spark, rows) == [("A", "BUY1", "SELL3", 10, 20.0), ("A", "BUY2", "SELL3", 2, 2.0)]


@pytest.mark.parametrize("block_shares", [1, 3, 7, 64, 1 << 20])
def test_equals_matching_share_by_share(spark, block_shares):
    rng = random.Random(block_shares)
    rows = [trade(rng.randrange(60), rng.choice(["BUY", "SELL", "SHORT"]), rng.choice([1, 2, 7, 30]), float(rng.randrange(9)),
                  rng.choice("AB"), f"t{i:03}") for i in range(80)]
    assert matches(spark, rows, block_shares=block_shares) == share_by_share(rows)


def test_nothing_matches_without_a_sale(spark):
    assert matches(spark, [trade(1, "BUY", 10)]) == [] == matches(spark, [])
