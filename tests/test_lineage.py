import datetime as dt
from strata.plans.layers import declared_edges

TS = dt.datetime(2023, 1, 1)


def _rows(df):
    return sorted((r.layer, r.table_name, r.depth) for r in df.collect())


def test_declared_edges():
    edges = declared_edges()
    assert len(edges) == 19
    assert ("silver", "Customer", "gold", "product_performance") not in edges
    assert not any(e[1] in ("Customer", "Calendar") and e[0] == "silver" for e in edges)
