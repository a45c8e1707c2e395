"""Shared measures of deliveries as plain loops, to hold results against."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal


def ratio(top, bottom):
    return None if top is None or not bottom else float(top) / float(bottom)


def total(rows, name):
    values = [r[name] for r in rows if r[name] is not None]
    return sum(values) if values else None


def mean(values):
    values = [float(v) for v in values if v is not None]
    return sum(values) / len(values) if values else None


def percentile(values, share):
    values = sorted(values)
    if not values:
        return None
    at = (len(values) - 1) * share
    low = math.floor(at)
    return values[low] + (at - low) * (values[min(low + 1, len(values) - 1)] - values[low])


def grouped(rows, key):
    out = defaultdict(list)
    for row in rows:
        out[key(row)].append(row)
    return out


def local(time):
    return time + timedelta(hours=3)


def month(time):
    return local(time).date().replace(day=1)


def service(trips):
    """Measures over rows of delivery_performance."""
    by_status = {s: [t for t in trips if t.delivery_status == s] for s in ("delivered", "failed", "cancelled")}
    delivered = by_status["delivered"]
    on_time, late = sum(t.is_on_time is True for t in delivered), [t.delay_minutes for t in delivered if (t.delay_minutes or 0) > 0]
    broken, loading = sum(t.breakdown_event_count > 0 for t in trips), sum(t.loading_delay_minutes > 0 for t in trips)
    return {
        "deliveries_count": len(trips), **{f"{s}_count": len(rows) for s, rows in by_status.items()},
        "on_time_delivery_rate": ratio(on_time, len(delivered)), "failed_rate": ratio(len(by_status["failed"]), len(trips)),
        "median_delay_minutes": percentile(late, 0.5), "p90_delay_minutes": percentile(late, 0.9),
        "breakdown_deliveries": broken, "breakdown_delivery_rate": ratio(broken, len(trips)),
        "loading_delay_deliveries": loading, "loading_delay_delivery_rate": ratio(loading, len(trips)),
    }


def money(rows):
    """Measures over rows of delivery_financial."""
    complete = [r for r in rows if r.financial_data_complete]
    losses = [max(-r.delivery_profit, Decimal(0)) for r in complete]
    lossy = sum(r.is_loss_making is True for r in rows)
    return {
        "complete_count": len(complete), "total_net_revenue": total(complete, "net_revenue"),
        "total_delivery_cost": total(complete, "total_delivery_cost"), "total_delivery_profit": total(complete, "delivery_profit"),
        "group_margin_pct": ratio(total(complete, "delivery_profit"), total(complete, "net_revenue")),
        "loss_making_deliveries": lossy, "loss_making_delivery_rate": ratio(lossy, len(complete)),
        "loss_amount": sum(losses) if losses else None, "data_completeness_rate": ratio(len(complete), len(rows)),
    }


def differences(found, expected, key):
    """Rows of ``found`` that differ from ``expected[key]`` in a column that both have."""
    def same(a, b):
        if isinstance(a, float) or isinstance(b, float):
            return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    rows = {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r.asDict() for r in found}
    problems = [("keys", set(rows) ^ set(expected))] if set(rows) != set(expected) else []
    for name, row in rows.items():
        wanted = expected.get(name, {})
        problems += [(name, c, row[c], wanted[c]) for c in row if c in wanted and not same(row[c], wanted[c])]
    compared = set().union(*(set(w) & set(r) for r, w in zip(rows.values(), expected.values()))) if rows else set()
    if rows and set(next(iter(rows.values()))) - compared - set(key):
        problems.append(("not compared", set(next(iter(rows.values()))) - compared - set(key)))
    return problems[:10]
