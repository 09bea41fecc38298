"""The manifest against a tree built from all records at once."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cohort_release.llm import manifest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels, place):
    for level in levels[:-1]:
        start = place // 3 * 3
        yield "".join(level[start:place]), "".join(level[place + 1 : start + 3])
        place //= 3


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_every_record_is_proven_and_every_change_found(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3**levels)
    sizes = {None: 1, "": 2, "a": 27, "b": 28, "z": 3, "é": 100}
    rows = [(name, n * 7 % 101, digest(str(name), str(n))) for name, size in sizes.items() for n in range(size)]
    records = spark.createDataFrame([(*r, r[2] if r[1] % 2 else digest("new", r[2])) for r in rows], "source string, id long, leaf string, given string")
    found = {r.leaf: r for r in manifest.proven_records(records, "source", "id", "leaf", "given").collect()}
    assert len(found) == len(rows)
    trees = {name: tree([x for _, x in sorted((i, leaf) for s, i, leaf in rows if s == name)]) for name in sizes}
    top = tree([trees[name][-1][0] for name in sizes])
    for place, name in enumerate(sizes):
        for i, leaf in enumerate(trees[name][0]):
            way, own = [*siblings(trees[name], i), *siblings(top, place)], found[leaf]
            node = leaf if own.key % 2 else digest("new", leaf)
            for before, after in way:
                node = digest(before, node, after)
            assert (own.subroot, own.root, own.proof, own.folded_root) == (trees[name][-1][0], top[-1][0], digest(*[a + b for a, b in way]), node)
            assert len(own.copied) == len(way) and (own.folded_root == own.root) == (own.key % 2 == 1)


def test_lone_and_no_records_and_fields_with_nulls(spark):
    one = spark.createDataFrame([(1, "s", "x", "y")], "id long, source string, leaf string, given string")
    row = manifest.proven_records(one, "source", "id", "leaf", "given").first()
    assert (row.subroot, row.root, row.folded_root, row.copied) == ("x", "x", "y", [])
    assert manifest.proven_records(one.limit(0), "source", "id", "leaf", "given").isEmpty()
    values = spark.createDataFrame([(None, "é:"), ("", "-")], "a string, b string")
    assert [r[0] for r in values.select(F.concat(manifest.field(F.col("a")), manifest.field(F.col("b")))).collect()] == ["-3:é:", "0:1:-"]
