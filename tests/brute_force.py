"""Plain-Python statements of the batch load rules, used as brute-force oracles on small inputs."""

import datetime as dt

OPEN = dt.date(9999, 12, 31)


def text_key(v):
    return (v or "").rstrip(" ").lower()


def equal(spec, a, b):
    for attr in spec.attrs:
        x, y = a[attr], b[attr]
        if attr in spec.price_cols:
            if spec.price_mode == "zero":
                if (x or 0) != (y or 0):
                    return False
            elif x != y:
                return False
        elif text_key(x) != text_key(y):
            return False
    return True


def prepared(rows, spec, d):
    """Accepted rows of batch ``d``: identical rows collapsed, NULL and conflicting keys set aside."""
    distinct = {tuple(r[c] for c in (spec.key, *spec.attrs)) for r in rows if r["load_date"] == d}
    by_key = {}
    for t in distinct:
        by_key.setdefault(t[0], []).append(t)
    return {k: dict(zip((spec.key, *spec.attrs), v[0])) for k, v in by_key.items() if k is not None and len(v) == 1}


def type2(spec, seed, staged):
    versions = [dict(v) for v in seed]
    max_sk = max((v[spec.sk] for v in versions), default=0)
    for d in sorted({r["load_date"] for r in staged}):
        close = d - dt.timedelta(days=1) if spec.close == "previous_day" else d
        opens = []
        for key, row in sorted(prepared(staged, spec, d).items()):
            current = [v for v in versions if v[spec.key] == key and v["is_current"] is True]
            for c in current:
                if not equal(spec, c, row):
                    c["end_date"], c["is_current"] = close, False
            if not any(equal(spec, c, row) for c in current):
                opens.append(row)
        for row in opens:
            max_sk += 1
            versions.append({spec.sk: max_sk, **row, "start_date": d, "end_date": OPEN, "is_current": True})
    return versions


def type1(spec, base, staged, stamp, created, modified, compare=True):
    dim = {r[spec.key]: dict(r) for r in base}
    max_sk = max((r[spec.sk] for r in base), default=0) if spec.sk else 0
    for d in sorted({r["load_date"] for r in staged}):
        for key, row in sorted(prepared(staged, spec, d).items()):
            if key in dim:
                if not compare or not equal(spec, dim[key], row):
                    dim[key].update({a: row[a] for a in spec.attrs})
                    if modified:
                        dim[key][modified] = stamp(d)
            else:
                new = dict(row)
                if spec.sk:
                    max_sk += 1
                    new[spec.sk] = max_sk
                if created:
                    new[created] = new[modified] = stamp(d)
                dim[key] = new
    return list(dim.values())
