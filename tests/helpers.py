"""Builders of small store tables for tests."""

from shedlab.schemas import ITEMMETA, ITEMS, POSTMETA, POSTS
from shedlab.sources.store import OrderStore


def ser_str(s):
    return f's:{len(s.encode("utf-8"))}:"{s}";'


def ser_calc(rows, product_id=4403, total="30"):
    body = "".join(
        f"i:{i};a:2:{{{ser_str('label')}{ser_str(lbl)}{ser_str('value')}{ser_str(val)}}}" for i, (lbl, val) in enumerate(rows)
    )
    return (
        f"a:5:{{{ser_str('product_id')}i:{product_id};{ser_str('item_name')}{ser_str('Panel')}"
        f"{ser_str('order_id')}i:1;{ser_str('calc_data')}a:{len(rows)}:{{{body}}}{ser_str('ccb_total')}d:{total};}}"
    )


def ser_panel(specimens):
    out = []
    for i, (sid, gen, tests, price) in enumerate(specimens):
        t = "".join(f"i:{k};{ser_str(x)}" for k, x in enumerate(tests))
        out.append(
            f"i:{i};a:4:{{{ser_str('id')}{ser_str(sid)}{ser_str('genetics')}{ser_str(gen)}"
            f"{ser_str('tests')}a:{len(tests)}:{{{t}}}{ser_str('price')}d:{price};}}"
        )
    return f"a:{len(specimens)}:{{{''.join(out)}}}"


def post(id_, post_type="shop_order", status="wc-completed", date="2024-01-05 10:00:00", parent=0, guid=None):
    import datetime as dt

    d = dt.datetime.fromisoformat(date)
    return (id_, 1, d, d, "", f"Order {id_}", "", status, "closed", "closed", "", f"order-{id_}", "", "", d, d, "",
            parent, guid or f"https://shop.example.test/?p={id_}", 0, post_type, "", 0)


def store(spark, posts=(), postmeta=(), items=(), itemmeta=()):
    return OrderStore(
        spark.createDataFrame(list(posts), POSTS),
        spark.createDataFrame(list(postmeta), POSTMETA),
        spark.createDataFrame(list(items), ITEMS),
        spark.createDataFrame(list(itemmeta), ITEMMETA),
    )
