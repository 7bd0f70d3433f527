"""The index of persons, compared with a comparison of every record with every other."""

from __future__ import annotations

import random

import pytest

from ehrspark.plans.persons import SHORT, connected, person_index
from tests.tiny import D

RECORD = "patient_key string, precedence int, name string, DateOfBirth date, Gender string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_index(records):
    names = [" ".join(sorted((r[2] or "").lower().split())) for r in records]
    group = list(range(len(records)))
    for i, a in enumerate(records):
        for j, b in enumerate(records[:i]):
            gender = {a[4], b[4]} - {None, "U"}
            if a[3] and a[3] == b[3] and len(gender) < 2 and names[i] and names[j] and distance(names[i], names[j]) <= 2:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    people = {g: [r for r, h in zip(records, group) if h == g] for g in group}
    return sorted((r[0], min(people[g], key=lambda p: p[1])[0], len(people[g])) for r, g in zip(records, group))


@pytest.mark.parametrize("length", [3, 9, SHORT])
def test_persons_equal_a_plain_comparison(spark, length):
    rng = random.Random(length)
    names = ["".join(rng.choices("ab é😀" if length < 9 else "abcdefgh é😀", k=length)) for _ in range(12)]

    def changed(name):
        for _ in range(rng.randint(0, 4)):
            at = rng.randint(0, len(name))
            name = name[:at] + rng.choice(["", "x", "Y"]) + name[at + rng.randint(0, 1):]
        return name

    names = [changed(rng.choice(names)) for _ in range(110)] + [None, "", "  ", "Ann  Lee", "lee ann", "ab", "a", "x"]
    records = [(f"P{i}", -i, name, rng.choice([None, D(1900, 1, 1), D(1900, 1, 1), D(1980, 2, 3)]), rng.choice(["M", "F", "U", None]))
               for i, name in enumerate(names)]
    assert sorted(map(tuple, person_index(spark.createDataFrame(records, RECORD)).collect())) == plain_index(records)


def test_no_records_give_no_persons(spark):
    assert person_index(spark.createDataFrame([], RECORD)).count() == 0


def test_a_long_chain_is_one_group(spark):
    order = random.Random(1).sample(range(60), 60)
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (101, 101)], "a long, b long")
    assert sorted(map(tuple, connected(links).collect())) == [*((i, 0) for i in range(60)), (100, 100), (101, 100)]
