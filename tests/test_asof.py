"""As-of joins against a comparison of every row with every event of its key, on made-up rows."""

import random

import pytest

from tidemark.operators.asof import as_of, covered_by


@pytest.mark.parametrize("bucket_rows", [3, 10_000])
def test_each_row_meets_its_latest_earlier_event(spark, bucket_rows):
    rng = random.Random(bucket_rows)
    # Key 1 is busy; some keys have only rows or only events; times tie, log positions may be missing.
    key = lambda: rng.choice([1, 1, 1, 2, 3, None])
    events = [(key(), rng.choice([*range(60), None]), rng.choice([None, 1, 2]), i, rng.choice(["a", "b", None])) for i in range(300)]
    rows = [(i, key() or rng.choice([None, 9]), rng.choice([*range(-5, 70), None]), "clash") for i in range(200)]
    got = as_of(
        spark.createDataFrame(rows, "row_id int, k int, at long, pos string"),
        spark.createDataFrame(events, "k int, ts long, lsn long, pos int, name string"),
        "k", "at", ["ts", "lsn", "pos"], ["name"], bucket_rows,
    )

    def expected(k, at):
        lowest = lambda x: (x is not None, x or 0)
        known = [e for e in events if None not in (k, at, e[1]) and e[0] == k and e[1] <= at]
        return max(known, key=lambda e: tuple(map(lowest, e[1:4])))[4] if known else None

    assert sorted(tuple(r) for r in got.collect()) == [(*r, expected(r[1], r[2])) for r in rows]
    none = spark.createDataFrame([], "k int, ts long, lsn long, pos int, name string")
    assert as_of(got.drop("name"), none, "k", "at", ["ts"], ["name"]).where("name IS NULL").count() == 200


@pytest.mark.parametrize("bucket_rows", [3, 10_000])
def test_each_note_covers_only_the_next_event(spark, bucket_rows):
    rng = random.Random(bucket_rows)
    # Made-up positions: key 1 is busy, notes tie with events and with each other.
    places = [(k, ts, lsn) for k in (1, 2, 4) for ts in range(0, 60 if k == 1 else 9) for lsn in (None, 3)]
    events = [(*p, f"e{i}") for i, p in enumerate(rng.sample(places, 60))]
    notes = [(rng.choice([1, 1, 2, 3, None]), rng.randrange(65), rng.choice([None, 3, 5]), i) for i in range(150)]
    got = covered_by(
        spark.createDataFrame(events, "k int, ts long, lsn long, name string"),
        spark.createDataFrame(notes, "k int, ts long, lsn long, note int"),
        "k", ["ts", "lsn"], "note", "notes", bucket_rows,
    )
    at = lambda row: (row[1], -1 if row[2] is None else row[2])
    covering = {e: [] for e in events}
    for n in notes:
        later = [e for e in events if e[0] == n[0] and at(e) >= at(n)]
        if later:
            covering[min(later, key=at)].append((*at(n), n[3]))
    expected = {(*e, len(c), max(c)[2] if c else None) for e, c in covering.items()}
    assert {tuple(r) for r in got.collect()} == expected and got.count() == len(events)
    assert any(len(c) > 1 for c in covering.values()) and not all(covering.values())
