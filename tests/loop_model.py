"""The allocation rules stated for one order at a time, in plain Python, used to check the Spark version."""

from __future__ import annotations

from fractions import Fraction

COMPONENTS = ("Subcomponent_1", "Subcomponent_2")
CHIP = "Advanced_Chip"


def queue_key(order):
    week, date, order_id, _, _, quantity = order
    return week, order_id, date is None, date or "", quantity


def promised_units(orders, supply):
    """The least of each component's receipts and twice the chip demand less that of the first week."""
    weeks = {row[0] for row in (*orders, *supply)}
    chips = [(o[0], o[5]) for o in orders if o[4] == CHIP]
    target = sum(q * (1 if week == min(weeks) else 2) for week, q in chips)
    return min(target, *(sum(q for _, product, q in supply if product == c) for c in COMPONENTS))


def allocate(orders, supply, master):
    """orders: (week, delivery_date, order_id, customer_name, product_type, quantity) typed rows;
    supply: (week, product_type, quantity); master: {customer: (priority, segment)}.
    Returns a list of (week, order_id, customer_name, segment, priority, quantity, allocated, status)."""
    if not orders:
        return []
    cap = promised_units(orders, supply)
    tier = {o[3]: master.get(o[3], (99, "Unknown")) for o in orders}

    def units(belongs):
        return sum(o[5] for o in orders if belongs(o))

    def allocated(place, order):
        """What is left of the customer's share after the orders ahead, between nothing and the whole order."""
        priority, customer = tier[order[3]][0], order[3]
        of_tier = units(lambda o: tier[o[3]][0] == priority)
        better = units(lambda o: tier[o[3]][0] < priority)
        filled = max(0, min(of_tier, cap - better))
        rate = filled / of_tier if of_tier else 1.0
        share = int(units(lambda o: o[3] == customer) * rate)
        ahead = sum(o[5] for o in queue[:place] if o[3] == customer)
        return max(0, min(order[5], share - ahead))

    queue = sorted(orders, key=queue_key)
    rows = []
    for place, order in enumerate(queue):
        given = allocated(place, order)
        part = Fraction(given, order[5]) if order[5] else 1
        status = {0: "Unfulfilled", 1: "Full"}.get(part, "Partial")
        priority, segment = tier[order[3]]
        rows.append((order[0], order[2], order[3], segment, priority, order[5], given, status))
    return rows
