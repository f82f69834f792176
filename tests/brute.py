"""Plain pandas answers to the analyses, written independently of the library.

They read the sample tables with pyarrow and compute row by row, so they are a
slow but transparent second opinion on the Spark plans.
"""

from __future__ import annotations

import math
import os
from datetime import datetime

import pandas as pd
import regex

EXTRACTS = ("crime_reports_2010_2019", "crime_reports_2020_2025")
OPEN = {"UNK", "Invest Cont"}
LINE = regex.compile(r"^\s*(\S+)\s+(\S.*)$", regex.S)


def table(base: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def crimes(base: str) -> pd.DataFrame:
    return pd.concat([table(base, n) for n in EXTRACTS], ignore_index=True)


def none_if_nan(v):
    return None if v is None or (isinstance(v, float) and math.isnan(v)) else v


def band(age) -> str:
    if age is None or pd.isna(age):
        return "unknown"
    age = int(age)
    if 1 <= age <= 17:
        return "children"
    if 18 <= age <= 24:
        return "young_adults"
    if 25 <= age <= 64:
        return "adults"
    if age >= 65:
        return "elderly"
    return "unknown"


def victim_age_groups(base: str) -> dict[str, int]:
    out: dict[str, int] = {}
    for desc, age in zip(crimes(base)["crm_cd_desc"], crimes(base)["vict_age"]):
        if desc is None or "aggravated assault" not in desc.lower():
            continue
        b = band(none_if_nan(age))
        if b != "unknown":
            out[b] = out.get(b, 0) + 1
    return out


def strict_year(text):
    if text is None:
        return None
    try:
        return datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p").year
    except ValueError:
        return None


def closed_rates(base: str) -> dict[tuple, tuple]:
    groups: dict[tuple, list[int]] = {}
    df = crimes(base)
    for date, area, status in zip(df["date_occ"], df["area_name"], df["status_desc"]):
        key = (strict_year(date), area)
        g = groups.setdefault(key, [0, 0])
        g[0] += 1
        g[1] += 0 if status in OPEN else 1
    return {k: (t, c, c / t * 100) for k, (t, c) in groups.items()}


def ranks(rates: dict[tuple, tuple], k: int) -> set[tuple]:
    """(year, precinct, rank) for gapped ranks up to ``k``."""
    out = set()
    by_year: dict = {}
    for (year, precinct), (_, _, rate) in rates.items():
        by_year.setdefault(year, []).append((precinct, rate))
    for year, items in by_year.items():
        for precinct, rate in items:
            r = 1 + sum(1 for _, other in items if other > rate)
            if r <= k:
                out.add((year, precinct, r))
    return out


def mo_pairs(base: str) -> list[tuple[str, str]]:
    pairs = []
    for line in table(base, "mo_code_lines")["line"]:
        m = LINE.match(line) if line is not None else None
        if m:
            pairs.append((m.group(1), m.group(2)))
    return pairs


def weapon_codes(base: str) -> set[str]:
    return {c for c, d in mo_pairs(base) if "gun" in d.lower() or "weapon" in d.lower()}


def name_key(text):
    return None if text is None else text.upper().strip(" ")


def haversine(lat1, lon1, lat2, lon2) -> float:
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    h = min(h, 1.0)
    return 6371.0 * 2 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def weapon_incident_distance(base: str) -> dict[str, tuple[float | None, int]]:
    codes = weapon_codes(base)
    stations = table(base, "police_stations")
    by_key: dict = {}
    for division, x, y in zip(stations["division"], stations["x"], stations["y"]):
        by_key.setdefault(name_key(division), []).append((division, x, y))
    sums: dict[str, list] = {}
    df = crimes(base)
    for area, mo, lat, lon in zip(df["area_name"], df["mocodes"], df["lat"], df["lon"]):
        lat, lon = none_if_nan(lat), none_if_nan(lon)
        if lat is None or lon is None or lat == 0 or lon == 0 or mo is None:
            continue
        if not codes.intersection(regex.findall(r"\S+", mo)):
            continue
        for division, x, y in by_key.get(name_key(area), []):
            s = sums.setdefault(division, [0.0, 0, 0])
            d = haversine(lat, lon, y, x)
            s[0] += d
            s[1] += 1
            s[2] += 1
    return {k: (s / n if n else None, c) for k, (s, n, c) in sums.items()}


def parse_money(text):
    if text is None:
        return None
    try:
        return float(text.replace("$", "").replace(",", "").strip())
    except ValueError:
        return None


def income_per_capita(base: str) -> list[tuple]:
    census = table(base, "zip_census")
    income = table(base, "zip_income")
    out = []
    for _, c in census.iterrows():
        z = none_if_nan(c["zip_code"])
        if z is None:
            continue
        pop, hh = none_if_nan(c["total_population"]), none_if_nan(c["total_households"])
        for _, i in income[income["zip_code"] == z].iterrows():
            if pop is None or hh is None or pop <= 0 or hh <= 0:
                continue
            money = parse_money(i["estimated_median_income"])
            out.append((int(z), None if money is None else float(money / (float(pop) / float(hh)))))
    return out
