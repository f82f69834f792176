import math
import random

from crimelens.operators.components import connected_components
from crimelens.plans.series import linked_series

FIELDS = "dr_no long, date_occ string, lat double, lon double, mocodes string"


def smallest_reachable(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def km(a, b):
    p, q = math.radians(a[2]), math.radians(b[2])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, h)))


def test_chains_stars_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (201, 200), (200, 201)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    want = smallest_reachable({x for pair in links for x in pair}, links)
    assert got == want
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_series_equal_comparing_every_pair(spark):
    rng = random.Random(11)
    rows = []
    for n in range(260):
        lat, lon = 34 + rng.randrange(30) * 0.0013, -118.4 + rng.randrange(30) * 0.0015
        if n % 13 == 0:
            lat, lon = lon, lat  # typed in the wrong order
        day = rng.randrange(150)
        date = f"{1 + day // 28:02}/{1 + day % 28:02}/2019 12:00:00 AM"
        rows.append((rng.randrange(200), date, lat, lon, rng.choice(["0344", "0344 1402", "1402\t0100 ", "01", None, " "])))
    rows += rows[:5] + [(900, None, 34.0, -118.4, "0344"), (901, "01/01/2019 12:00:00 AM", 0.0, -118.4, "0344"), (902, "13/01/2019 12:00:00 AM", 34.0, -118.4, "0344")]
    day = lambda r: (int(r[1][:2]) - 1) * 31 + int(r[1][3:5]) - (3 if r[1][:2] > "02" else 0) - (1 if r[1][:2] > "04" else 0)
    real = [r for r in rows if r[0] < 900]
    codes = [set((r[4] or "").split()) for r in real]
    links = [
        (a[0], b[0]) for i, a in enumerate(real) for j, b in enumerate(real[:i])
        if codes[i] & codes[j] and abs(day(a) - day(b)) <= 28 and km(a, b) <= 0.4
    ]
    root = smallest_reachable({r[0] for r in real}, links)
    sizes = list(root.values())
    want = sorted((i, s, sizes.count(s)) for i, s in root.items())
    assert sorted(map(tuple, linked_series(spark.createDataFrame(rows, FIELDS).repartition(4)).collect())) == want
    assert 1 < len(set(sizes)) < len(sizes)
