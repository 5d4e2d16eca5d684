"""Link periods and the compacted link state against changes applied one by one."""

import datetime as dt
import os
import random
from collections import defaultdict
from linkrank.plans import feed as plans

T0 = dt.datetime(2026, 3, 1)
CHANGES = "change_id long, emitted_at timestamp, action string, src string, dst string"


def periods(base, changes):
    """Rows (src, dst, from, to) by applying changes (id, time, action, src, dst) in order."""
    by_link = defaultdict(dict)
    for change, time, action, src, dst in sorted(changes):
        by_link[src, dst][time] = action
    out = []
    for link in set(base) | by_link.keys():
        since, present = None, link in base
        for time, action in sorted(by_link[link].items()):
            if action == "add" and not present:
                since, present = time, True
            elif action == "remove" and present:
                out.append((*link, since, time))
                present = False
        if present:
            out.append((*link, since, None))
    return sorted(out, key=str)


def state(rows):
    """Each link with its deciding change."""
    newest = {}
    for change, time, action, src, dst in rows:
        newest[src, dst] = max(newest.get((src, dst), (T0.min, -1, "")), (time, change, action))
    return {(*link, action == "add", change, time) for link, (time, change, action) in newest.items()}


def test_merging_again_writes_nothing(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    first = plans.merge_feed_into_edges(spark, folder, f"{scratch}/links")
    files = sorted(os.walk(f"{scratch}/links"))
    again = plans.merge_feed_into_edges(spark, folder, f"{scratch}/links")
    assert sorted(os.walk(f"{scratch}/links")) == files and len(files[0][1]) == 1
    assert sorted(map(tuple, first.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
