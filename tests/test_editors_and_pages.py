"""Editor retention, shared editors and the page catalogue against plain Python, on invented changes."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest

from editpulse.plans import catalogue, editors
from tests.builders import T0, topic_df, utc

DAY = 86_400


def invented(seed, n=500):
    """Changes with odd rows: missing fields, canaries, bots, users that differ in case, one very busy user."""
    rng = random.Random(seed)
    for i in range(n):
        change = {
            "timestamp": T0 + rng.randrange(6) * DAY + rng.randrange(50), "bot": rng.random() < 0.2,
            "user": "busy" if i % 3 == 0 else rng.choice(["Ann", "ann", "", "Bo", "Ça", *map(str, range(20))]),
            "server_name": rng.choice(["a.x", "a_x", "b.x", "é.x", "", "z"]), "title": rng.choice(["Hot", "Hot", "hot", " Hot", "p", "q"]),
            "length": {"old": 1, "new": rng.randint(0, 50)}, "revision": {"old": 1, "new": rng.randint(1, 60)},
            "log_action": rng.choice([None] * 12 + ["delete", "delete", "restore"]), "meta": {"domain": rng.choice(["a", "a", "a", "Canary"])},
        }
        for field in ("timestamp", "user", "bot", "server_name", "title", "length", "revision"):
            if rng.random() < 0.05:
                del change[field]
        yield change


@pytest.fixture(scope="module")
def changes():
    return list(invented(7))


@pytest.fixture(scope="module")
def topic(spark, changes):
    rows = topic_df(spark, [*changes, None, "{bad", "[]"])
    return rows.union(rows.limit(60))


def kept(changes):
    return [c for c in changes if c["meta"]["domain"] != "Canary"]


def human(changes):
    return [c for c in kept(changes) if c.get("user") and not c.get("bot")]


def test_retention(topic, changes):
    days = defaultdict(set)
    for c in human(changes):
        if "timestamp" in c:
            days[c["user"]].add(c["timestamp"] // DAY)
    counts, everyone = defaultdict(int), defaultdict(int)
    for active in days.values():
        everyone[min(active)] += 1
        for day in active:
            counts[min(active), day - min(active)] += 1
    want = {(dt.date(1970, 1, 1) + dt.timedelta(first), day, n, n / everyone[first]) for (first, day), n in counts.items()}
    assert {tuple(r) for r in editors.retention(topic).collect()} == want
    assert editors.retention(topic.limit(0)).count() == 0


def test_shared_editors(topic, changes):
    users = defaultdict(set)
    for c in human(changes):
        users[c.get("server_name", "").replace(".", "_")].add(c["user"])
    want = {(a, b, len(users[a] & users[b]), len(users[a] & users[b]) / len(users[a] | users[b]))
            for a, b in combinations(sorted(users), 2) if users[a] & users[b]}
    assert {tuple(r) for r in editors.shared(topic).collect()} == want
    assert editors.shared(topic.limit(0)).count() == 0


def pages(changes):
    by_page = defaultdict(list)
    for c in kept(changes):
        by_page[c.get("server_name", ""), c.get("title", "")].append(c)
    for page, all_changes in by_page.items():
        revisions = {c["revision"]["new"] for c in all_changes if "revision" in c}
        if revisions:
            latest = [c for c in all_changes if c.get("revision", {}).get("new") == max(revisions)]
            at = max(c.get("timestamp", 0) for c in latest)
            acted = lambda action: max([c.get("timestamp", 0) for c in all_changes if c["log_action"] == action], default=-1)
            size = max(c.get("length", {}).get("new", 0) for c in latest)
            yield (*page, max(revisions), utc(at), max(c.get("user", "") for c in latest), size, len(revisions), acted("delete") > max(at, acted("restore")))


def test_catalogue(spark, topic, changes, scratch):
    want = set(pages(changes))
    assert {row[-1] for row in want} == {True, False}
    assert {tuple(r) for r in catalogue.catalogue(catalogue.page_revisions(topic)).collect()} == want


def test_catalogue_from_new_records_alone(spark, topic, changes, scratch, monkeypatch):
    """Runs over a growing topic end at the same catalogue, and none reads old records again."""
    monkeypatch.setattr(catalogue.ST, "MOST_LAYERS", 2)
    for end in (200, 200, 350, 1000):
        found = catalogue.update_catalogue(spark, topic.where(f"offset < {end}"), scratch)
        assert {tuple(r) for r in found.collect()} == set(pages(changes[:end]))
    emptied = topic.where("offset < 0")
    assert {tuple(r) for r in catalogue.update_catalogue(spark, emptied, scratch).collect()} == set(pages(changes))
