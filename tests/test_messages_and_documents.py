import pytest

from tessera.functions.delimited import parse_row
from tessera.plans import shop
from tessera.plans.fraud import TRANSACTION_SCHEMA
from tessera.session import scratch_path
from tessera.streaming import fraud_stream as fs

#: Made-up rows with every kind of text that could break a delimited message.
ODD_ROWS = [(1, t, 0.1 + 0.2, "C1", 1e300, 5e-324, t, -0.0, None, 0, 1)
            for t in (None, "", " a ", "a,b", 'say "hi"', '"', '""', "two\nlines\r\n", ",", 'x",y', "été 中", "\\N", "null", "long, " * 20_000)]


def bag(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_messages_come_back_exactly_after_a_restart(spark):
    rows = spark.createDataFrame(ODD_ROWS * 2, TRANSACTION_SCHEMA)
    source, out = scratch_path(spark, "messages"), scratch_path(spark, "parsed")
    fs.to_messages(rows).write.parquet(source)
    assert bag(fs.run_message_stream(spark, source, out)) == bag(rows)
    fs.to_messages(rows.limit(3)).write.mode("append").parquet(source)
    assert fs.run_message_stream(spark, source, out).count() == rows.count() + 3


def test_all_transactions_come_back(spark, odd):
    assert bag(fs.transaction_messages_job(spark, odd)) == bag(spark.read.parquet(f"{odd}/transactions.parquet"))


@pytest.mark.parametrize("message, start", [("7,PAYMENT,1.5", (7, "PAYMENT", 1.5, None)), ("x,,y,C1,,,,,,,,more", (None, None, None, "C1")),
                                            ("", (None,) * 4), (None, (None,) * 4), (',"",3', (None, "", 3.0, None))])
def test_messages_from_elsewhere(spark, message, start):
    messages = spark.createDataFrame([(message,)], "m string")
    assert tuple(messages.select(*parse_row(messages["m"], TRANSACTION_SCHEMA)).first())[:4] == start


def test_customer_documents_hold_every_order(spark, odd):
    got = shop.customer_documents_job(spark, odd).collect()
    orders = spark.read.parquet(f"{odd}/shop_orders.parquet").collect()
    customers = {r.customer_id: r for r in spark.read.parquet(f"{odd}/shop_customers.parquet").collect()}
    assert sum(len(r.orders) for r in got) == len(orders)
    assert {r.customer_id for r in got} == set(customers) | {o.user_id for o in orders}
    lists = {}
    for o in sorted(orders, key=lambda o: (o.order_date is not None, o.order_date or 0, o.order_id)):
        lists.setdefault(o.user_id, []).append((o.order_id, o.product_id, o.quantity, o.total_amount, o.order_date, o.status))
    for r in got:
        assert [tuple(o) for o in r.orders] == lists.get(r.customer_id, [])
        known = customers.get(r.customer_id)
        assert (r.name, r.email, r.country) == ((known.name, known.email, known.country) if known else (None,) * 3)
