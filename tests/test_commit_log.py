"""The commit log stays short to read, and tells the same after any number of commits."""

import datetime as dt

from dimvault.plans import publish
from dimvault.plans.publish import StagedBatch, Warehouse, batch_stats
from dimvault.session import shared_folder


def test_opening_reads_few_files_and_finds_all_that_stands(fresh, monkeypatch):
    monkeypatch.setattr(publish, "SEGMENT_FILES", 3)
    root, day = shared_folder(fresh) + "/log", dt.date(2025, 3, 3)
    wh = Warehouse(fresh, root)
    wh.commit("t", None, {"current": "seed"}, {})
    for k in range(8):
        d = day + dt.timedelta(days=k)
        wh.commit("t", d, {"current": f"state {k}"}, batch_stats({d: StagedBatch(k, 7)}))
        if k == 4:
            wh.rewind("t", day + dt.timedelta(days=3))
        if k % 3 == 0:
            wh.commit("pointer", None, {"current": f"p{k}"}, {})
        again = Warehouse(fresh, root)
        assert again.history("t") == wh.history("t") and again.latest("pointer") == wh.latest("pointer")
        assert again._files <= 3
    assert again.applied("t") == {day + dt.timedelta(days=k): StagedBatch(k, 7) for k in (0, 1, 2, 5, 6, 7)}
    assert again.latest("pointer").outputs == {"current": "p6"} and again.find("t", None).outputs == {"current": "seed"}
