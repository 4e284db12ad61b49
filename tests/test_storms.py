"""Storms against a plain flood fill; the flashes are made up, or those of the tables."""

import itertools
import random

import numpy as np
import pytest
from flashgrid.operators.components import connected_components
from flashgrid.plans.correction_jobs import correct_flashes_to_store

SCHEMA = "flash_id long, time_ns long, latitude double, longitude double"
SECOND = 10**9


def flood(items, touching):
    """For each item the smallest one that it is connected with."""
    left, found = set(items), {}
    for start in sorted(items):
        if start in left:
            left.remove(start)
            queue = [start]
            while queue:
                item = queue.pop()
                found[item] = start
                near = [o for o in touching(item) if o in left]
                left.difference_update(near)
                queue += near
    return found


@pytest.mark.parametrize("last_links", [10**6, 20, 0])
def test_components_of_a_path(spark, last_links):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(50, 50), (60, None)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, last_links).collect()}
    assert found == {k: 0 for k in range(41)} | {50: 50}
    assert connected_components(links.limit(0), last_links).count() == 0


def made_flashes(count, seed, spread):
    some = random.Random(seed)
    rows = [(k, some.randint(-spread, spread) * SECOND // 4, some.uniform(-1, 1) * spread / 40, some.uniform(-1, 1) * spread / 40) for k in range(count)]
    some.shuffle(rows)
    # Exactly a second and a tenth of a degree apart, and just beyond.
    edge = [(count, 10**12, 50.0, 0.0), (count + 1, 10**12 + SECOND, 50.0, 0.1), (count + 2, 10**12 + 2 * SECOND + 1, 50.0, 0.1)]
    return rows + edge


def plain_tracks(rows):
    boxes = {}
    for k, t, y, x in rows:
        boxes.setdefault((t // (600 * SECOND), int(np.floor(y / 0.25)), int(np.floor(x / 0.25))), []).append((k, y, x))
    found = flood(boxes, lambda b: [tuple(p + d for p, d in zip(b, o)) for o in itertools.product((-1, 0, 1), repeat=3)])
    storms = {}
    for box, start in found.items():
        storms.setdefault(start, {}).setdefault(box[0], []).extend(boxes[box])
    out = {}
    for cycles in storms.values():
        first, last = min(cycles), max(cycles)
        mean = [np.mean([f[k] for f in cycles[c]]) for c in (first, last) for k in (1, 2)]
        out[min(f[0] for own in cycles.values() for f in own)] = (
            first * 600, last * 600, sum(map(len, cycles.values())), max(map(len, cycles.values())), *np.round(mean, 9))
    return out


def tracks(df):
    rows = df.selectExpr("storm_id", "unix_seconds(first_cycle)", "unix_seconds(last_cycle)", "flashes", "peak_flashes",
                         "start_latitude", "start_longitude", "end_latitude", "end_longitude").collect()
    return {r[0]: (*r[1:5], *np.round(r[5:], 9)) for r in rows}
