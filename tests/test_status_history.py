"""The status history equals a one-by-one replay of all payments and status requests."""

from emporia.operators.status_history import order_status_history
from emporia.sources.tables import Shop


def _norm(s):
    return None if s is None else s.strip(" ").lower()


def _replay(shop):
    bills, ships = {}, {}
    for b in sorted(shop.bill.collect(), key=lambda b: b.id):
        bills.setdefault(b.order_id, []).append([b.id, _norm(b.status)])
    for d in sorted(shop.delivery.collect(), key=lambda d: d.id):
        ships.setdefault(d.order_id, d.delivered_date)
    status = {o.id: _norm(o.status) for o in shop.shop_orders.collect()}
    periods = {k: [(s, None)] for k, s in status.items()}
    rejected, paid = {}, set()

    def gate(order):
        own = bills.get(order)
        if not own:
            return "no_bill"
        if order not in ships:
            return "no_delivery"
        if own[0][1] not in (None, "paid"):
            return "unpaid"
        return "undelivered" if ships[order] is None else None

    def move(order, new, event):
        if status[order] != new:
            status[order] = new
            periods[order].append((new, event))

    events = shop.events("op IN ('pay', 'set_status')").collect()
    for e in sorted(events, key=lambda e: (e.ts, e.event_id)):
        own, new = bills.get(e.order_id, []), _norm(e.new_status)
        if e.op == "pay":
            if len(own) != 1:
                rejected[e.event_id] = "ambiguous_bill" if own else "no_bill"
            elif own[0][1] == "paid":
                rejected[e.event_id] = "already_paid"
            elif own[0][1] in ("canceled", "refunded"):
                rejected[e.event_id] = "canceled_or_refunded"
            else:
                own[0][1] = "paid"
                paid.add(own[0][0])
                if e.order_id in status and gate(e.order_id) is None:
                    move(e.order_id, "received", e.event_id)
        elif e.order_id not in status:
            rejected[e.event_id] = "unknown_order"
        elif new not in ("delivered", "received", "processing"):
            rejected[e.event_id] = "bad_status"
        elif new == "processing" or new == status[e.order_id] or gate(e.order_id) is None:
            move(e.order_id, new, e.event_id)
        else:
            rejected[e.event_id] = gate(e.order_id)
    return periods, rejected, paid, status


def test_history_equals_replay(spark, sf_root):
    shop = Shop(spark, sf_root)
    out = order_status_history(shop)
    periods, rejected, paid, status = _replay(shop)
    found = {}
    for r in sorted(out["result"].collect(), key=lambda r: (r.order_id, r.seq)):
        found.setdefault(r.order_id, []).append(r)
    assert {k: [(r.status, r.event_id) for r in v] for k, v in found.items()} == periods
    assert max(map(len, periods.values())) > 2
    for own in found.values():
        assert [r.seq for r in own] == list(range(1, len(own) + 1))
        assert [r.valid_to for r in own] == [r.valid_from for r in own[1:]] + [None]
    assert {r.event_id: r.reason for r in out["rejected_events"].collect()} == rejected
    before = {b.id for b in shop.bill.collect() if _norm(b.status) == "paid"}
    assert {b.id for b in out["bill"].collect() if _norm(b.status) == "paid"} == before | paid
    assert {o.id: _norm(o.status) for o in out["shop_orders"].collect()} == status


def test_payment_opens_the_gate_for_a_later_request(spark):
    from emporia.sources.tables import SCHEMAS

    def table(name, *rows):
        columns = [c.split()[0] for c in SCHEMAS[name].split(", ")]
        if name == "app_events":
            columns = ["event_id", "ts", "op", "order_id", "new_status"]
        df = spark.createDataFrame([tuple(map(r.get, columns)) for r in rows], ", ".join(f"{c} string" for c in columns))
        types = dict(c.split(" ", 1) for c in SCHEMAS[name].split(", ") if " " in c)
        return df.selectExpr(*[f"cast({c} AS {types[c]}) AS {c}" for c in columns])

    shop = Shop(spark, "").replace(
        shop_orders=table("shop_orders", {"id": "1", "status": " Processing"}, {"id": "2", "status": "lost "}),
        bill=table("bill", {"id": "1", "order_id": "1", "status": "pending"}),
        delivery=table("delivery", {"id": "1", "order_id": "1", "delivered_date": "2026-01-01"}),
        app_events=table(
            "app_events",
            {"event_id": "1", "ts": "2026-01-02", "op": "set_status", "order_id": "1", "new_status": "delivered"},
            {"event_id": "2", "ts": "2026-01-03", "op": "pay", "order_id": "1"},
            {"event_id": "3", "ts": "2026-01-04", "op": "set_status", "order_id": "1", "new_status": "DELIVERED"},
            {"event_id": "4", "ts": "2026-01-05", "op": "set_status", "order_id": None, "new_status": "delivered"},
            {"event_id": "5", "ts": "2026-01-05", "op": "pay", "order_id": None}))
    out = order_status_history(shop)
    assert sorted((r.order_id, r.seq, r.status, r.event_id) for r in out["result"].collect()) == [
        (1, 1, "processing", None), (1, 2, "received", 2), (1, 3, "delivered", 3), (2, 1, "lost", None)]
    assert {r.event_id: r.reason for r in out["rejected_events"].collect()} == {1: "unpaid", 4: "unknown_order", 5: "no_bill"}
