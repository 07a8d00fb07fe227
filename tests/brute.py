"""Plain-Python versions of the task rules, written from their definitions.

They run over collected rows of small tables and serve as the expected
results for the Spark operators.
"""

import re
from decimal import Decimal, InvalidOperation

WS = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
MONEY_RE = re.compile(rf"^[{WS}]*-?[0-9]+(\.[0-9]{{1,2}})?[{WS}]*$")
INT_RE = re.compile(rf"^[{WS}]*-?[0-9]+[{WS}]*$")
ID_RE = re.compile(rf"(?:[Rr][Ee][Tt][Uu][Rr][Nn]|[Rr][Ee][Ff][Uu][Nn][Dd])[{WS}]*"
                   rf"(?:[Ii][Dd]|#|[Nn][Uu][Mm][Bb][Ee][Rr])[:{WS}]*([A-Za-z0-9]+)")
AMT_RE = re.compile(rf"(?:[Rr][Ee][Ff][Uu][Nn][Dd]|[Aa][Mm][Oo][Uu][Nn][Tt])[:{WS}]*₹?[{WS}]*"
                    rf"([0-9,]+(?:\.[0-9]{{2}})?)")
PHRASES = ("return initiated", "return placed", "successfully", "return request", "pickup scheduled")


def strip(s):
    return s.strip(WS)


def blank(s):
    return s is None or s == ""


def money(s):
    if s is None or not MONEY_RE.match(s):
        return None
    return Decimal(strip(s)).quantize(Decimal("0.01"))


def integer(s):
    if s is None or not INT_RE.match(s):
        return None
    v = int(strip(s))
    return v if -2**31 <= v < 2**31 else None


def typed(row):
    c = row["cells"]
    w = len(c)
    if w < 11:
        return None
    g = lambda i: c[i] if i < w else None
    e = lambda i: "" if blank(g(i)) else g(i)
    amount = Decimal("0.00") if blank(g(3)) else money(g(3))
    num = 0 if blank(g(4)) else integer(g(4))
    out = {"source_file": row["source_file"], "row_number": row["row_number"],
           "address": e(0), "contact": e(1), "product_link": e(2), "amount": amount,
           "num_products": num, "order_date": e(5), "order_id": e(6), "delivery_date": e(7),
           "return_window": e(8), "status": strip(e(9)), "platform": e(10),
           "refund_id": e(11) if w > 11 else None, "return_status": e(12) if w > 12 else None,
           "refund_amount": money(g(13)), "timestamp": e(14) if w > 14 else None,
           "log": e(15) if w > 15 else None}
    out["rejected"] = amount is None or num is None
    return out


def pending(t):
    return t["status"].lower() == "pending" and not t["rejected"]


def intake(rows):
    out = []
    for r in rows:
        t = typed(r)
        if t is not None and pending(t):
            t = dict(t)
            del t["rejected"]
            out.append(t)
    return out


def return_id(text):
    if text is None:
        return None
    m = ID_RE.search(text)
    return m.group(1) if m else None


def refund(text):
    """(raw, amount, parse_failed)."""
    if text is None:
        return None, None, False
    m = AMT_RE.search(text)
    if not m:
        return None, None, False
    raw = m.group(1)
    digits = raw.replace(",", "")
    amt = None
    if digits:
        try:
            amt = Decimal(digits).quantize(Decimal("0.01"))
        except InvalidOperation:
            amt = None
    return raw, amt, amt is None


def success_phrase(text):
    low = (text or "").lower()
    return any(p in low for p in PHRASES)


def single_attempts(attempts):
    by_key = {}
    for a in attempts:
        k = (a["source_file"], a["row_number"])
        by_key.setdefault(k, set()).add(tuple(sorted(a.items())))
    return {k: dict(next(iter(v))) for k, v in by_key.items() if len(v) == 1}


def outcome(success, rid, status, amt, log):
    return {"success": success, "return_id": rid, "return_status": status,
            "refund_amount": amt, "log_message": log}


def classify(t, a):
    p = strip(t["platform"] or "")
    if a["error"] is not None:
        return outcome(False, None, "Failed", None, "Error: " + a["error"])
    if a["order_page_text"] is None or t["order_id"] not in a["order_page_text"]:
        return outcome(False, None, "Order Not Found", None,
                       f"Could not find order {t['order_id']} on {p}")
    if a["return_offered"] is not True:
        return outcome(False, None, "Support Needed", None,
                       "No return button found. May be out of return window or requires manual support.")
    rid = return_id(a["confirmation_text"])
    _, amt, failed = refund(a["confirmation_text"])
    if success_phrase(a["confirmation_text"]) and not failed:
        r = t["amount"] if amt is None or amt == 0 else amt
        return outcome(True, rid, "Return Placed", r,
                       f"Return successfully initiated for order {t['order_id']}")
    return outcome(False, rid, "Needs human review", amt,
                   "Return flow completed but could not verify success.")


def decide(tasks, attempts, failures, supported=("flipkart",)):
    fails = {(f["source_file"], strip(f["platform"] or "").lower()) for f in failures}
    singles = single_attempts(attempts)
    out = {}
    for t in tasks:
        k = (t["source_file"], t["row_number"])
        p = strip(t["platform"] or "")
        prior = (t["return_status"] or "").lower()
        if p.lower() not in supported:
            o = outcome(False, None, "Platform not supported", None,
                        f"Platform '{p}' automation not implemented")
        elif (t["source_file"], p.lower()) in fails:
            o = outcome(False, None, "Login failed", None, f"Could not login to {p}")
        elif "cancelled" in prior:
            o = outcome(True, t["refund_id"], "Already Cancelled & Refunded", t["refund_amount"],
                        f"Skipped: {t['return_status'] or ''}")
        elif "not yet delivered" in prior:
            o = outcome(False, None, "Not yet delivered", None, "Order not yet delivered")
        elif "support" in prior:
            o = outcome(False, None, "Support Needed", None, t["log"] if t["log"] else "Manual support needed")
        elif k in singles:
            o = classify(t, singles[k])
        else:
            continue
        out[k] = o
    return out


def preview(tasks):
    out = {}
    for t in tasks:
        k = (t["source_file"], t["row_number"])
        p = strip(t["platform"] or "")
        prior = (t["return_status"] or "").lower()
        if p.lower() != "flipkart":
            o = outcome(False, None, "Platform not supported", None,
                        f"Platform '{p}' automation not implemented")
        elif "cancelled" in prior:
            o = outcome(True, t["refund_id"], "Already Cancelled & Refunded", t["refund_amount"],
                        "[DRY RUN] Skipped — already cancelled")
        elif "not yet delivered" in prior:
            o = outcome(False, None, "Not yet delivered", None, "[DRY RUN] Cannot return — not yet delivered")
        elif "support" in prior:
            o = outcome(False, None, "Support Needed", None,
                        "[DRY RUN] Needs manual support: " + (t["log"] if t["log"] is not None else "None"))
        else:
            tail = f" for order {t['order_id']}" if not t["return_status"] else ""
            o = outcome(False, None, "Simulated — Would initiate return", None,
                        f"[DRY RUN] Would navigate to {p} and initiate return{tail}")
        out[k] = o
    return out


def writeback(typed_rows, outcomes, run_ts):
    out = []
    for t in typed_rows:
        t = dict(t)
        o = outcomes.get((t["source_file"], t["row_number"]))
        if o is not None:
            t["refund_id"] = o["return_id"] if o["return_id"] is not None else ""
            t["return_status"] = o["return_status"]
            if o["refund_amount"] is not None:
                t["refund_amount"] = o["refund_amount"]
            t["timestamp"] = run_ts
            t["log"] = o["log_message"]
            if o["success"]:
                t["status"] = "Done"
            elif "human review" in o["return_status"].lower():
                t["status"] = "Needs Review"
        out.append(t)
    return out
