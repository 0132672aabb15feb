"""The manifest's roots, proofs and verdicts against a plain tree, on rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from linger.llm import manifest
from linger.llm.shipping import ship_package
from linger.settings import work_dir


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _climb(nodes, paths):
    """Hash nodes up to one; ``paths`` lists for each leaf the siblings of every level."""
    owners = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for first in range(0, len(nodes), 3):
            run = nodes[first : first + 3]
            for k in range(len(run)):
                for leaf in owners[first + k]:
                    paths[leaf].append((run[:k], run[k + 1 :]))
        nodes = [_sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        owners = [sum(owners[i : i + 3], []) for i in range(0, len(owners), 3)]
    return nodes[0]


def _plain(rows):
    """Per row (source, id, leaf): subroot, root and siblings level by level."""
    by_source = {}
    for source, doc_id, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        by_source.setdefault(source, []).append((source, doc_id, leaf))
    paths = {s: [[] for _ in own] for s, own in by_source.items()}
    subroots = [_climb([r[2] for r in own], paths[s]) for s, own in by_source.items()]
    above = [[] for _ in subroots]
    root = _climb(subroots, above)
    return [(r, subroots[n], root, path + above[n]) for n, (s, own) in enumerate(by_source.items()) for r, path in zip(own, paths[s])]


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_roots_proofs_and_changed_rows(spark, levels):
    ship_package(spark)
    rows = [(i * 7 % 101, "abcé"[min(i // 3, 3)] if i % 11 else None) for i in range(70)] + [(None, "b"), (5, "z"), (5, "z"), (5, None)]
    leaf = manifest.leaf_digest(F.col("doc_id"), F.col("source"))
    received = F.when(F.col("doc_id") % 2 == 0, F.sha2(F.lit("changed").cast("binary"), 256)).otherwise(leaf)
    for some in (rows, rows[:1], []):
        frame = spark.createDataFrame(some, "doc_id long, source string").withColumns({"leaf": leaf, "received": received})
        got = manifest.check_rows(frame, work_dir(spark, "t"), levels).collect()
        size = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
        want = []
        for (_, doc_id, own), subroot, root, path in _plain([(s, i, _sha(size(i), size(s))) for i, s in some]) if some else []:
            folded = _sha("changed") if doc_id is not None and doc_id % 2 == 0 else own
            for before, after in path:
                folded = _sha(*before, folded, *after)
            proof = _sha(*(x for before, after in path for x in before + after))
            want.append((doc_id, own, subroot, root, proof, folded, folded == root))
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
        assert all(r["verified"] == (r["doc_id"] is None or r["doc_id"] % 2 == 1) for r in got)
