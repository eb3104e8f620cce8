"""Order-insensitive comparison of a Spark result with a SQL statement's result."""

import datetime as dt
import decimal
import math
from collections import Counter


def canon(v):
    if v is None:
        return "<null>"
    if isinstance(v, float):
        if math.isnan(v):
            return "<null>"
        return f"{v:.9g}"
    if isinstance(v, decimal.Decimal):
        return f"{float(v):.9g}" if v != v.to_integral_value() else str(int(v))
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ", timespec="microseconds")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(canon(x) for x in v) + "]"
    try:
        import numpy as np

        if isinstance(v, np.ndarray):
            return canon(v.tolist())
    except ImportError:
        pass
    return str(v)


def rows_of_spark(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(canon(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, drop=()):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    keep = [i for i, c in enumerate(cols) if c not in drop]
    return [cols[i] for i in keep], [tuple(canon(r[i]) for i in keep) for r in rel.fetchall()]


def assert_same(df, con, sql, drop=()):
    scols, srows = rows_of_spark(df, drop)
    dcols, drows = rows_of_duck(con, sql, drop)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    assert len(srows) == len(drows), f"row counts differ: spark {len(srows)} vs sql {len(drows)}"
    cs, cd = Counter(srows), Counter(drows)
    if cs != cd:
        only_s = list((cs - cd).elements())[:5]
        only_d = list((cd - cs).elements())[:5]
        raise AssertionError(f"rows differ; spark only {only_s}; sql only {only_d}")
