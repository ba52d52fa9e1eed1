"""Fingerprints, links and components against comparing every pair."""

from __future__ import annotations

import random

import xxhash

from baaki.llm import simhash
from baaki.operators.components import connected_components


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [words[i : i + 4] for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs]
    value = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_roots(prints: list[int]) -> dict[int, int]:
    """The smallest fingerprint that each one reaches."""
    left, roots = set(prints), {}
    for start in sorted(set(prints)):
        if start in left:
            left.discard(start)
            reached = [start]
            for here in reached:
                roots[here] = start
                near = {other for other in left if ((here ^ other) & (1 << 64) - 1).bit_count() <= 4}
                left -= near
                reached += near
    return roots


def test_components_of_fingerprints(spark):
    rng = random.Random(8)
    values = [0, -1, 1 << 62]
    for spread, count in ((3, 400), (12, 150), (64, 300)):
        centre = rng.getrandbits(64)
        for _ in range(count):
            value = centre
            for bit in rng.sample(range(64), rng.randint(0, min(spread, 14))):
                value ^= 1 << bit
            values.append(value)
    values = [v - (1 << 64) if v >> 63 and v > 0 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in [*values, None, values[5]]], "fingerprint long")
    found = {r.fingerprint: r.root for r in simhash.fingerprint_components(frame).collect()}
    expected = plain_roots(values)
    assert found.keys() == expected.keys()
    pairs = {(found[v], expected[v]) for v in values}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3), (200, 201), (200, 201)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)} | {201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_copies_of_texts(spark):
    rng = random.Random(2)
    base = [f"w{rng.randrange(500)}" for _ in range(400)]
    near = [*base[:200], "other", *base[201:]]
    texts = [(5, " ".join(base)), (3, " ".join(near).upper()), (9, " ".join(base)), (9, " ".join(base))]
    texts += [(1, None), (2, "  \n"), (None, "Ünder three"), (None, "Ünder three"), (8, "a b c d e " * 20_000)]
    texts += [(20 + i, " ".join(f"v{rng.randrange(9000)}" for _ in range(50))) for i in range(20)]
    docs = spark.createDataFrame([(i, t, "n") for i, t in texts], "doc_id long, text string, root string")
    rows = simhash.near_copies(docs).collect()
    assert sorted(r.fingerprint for r in rows) == sorted(plain_fingerprint(t) for _, t in texts)
    roots = plain_roots([plain_fingerprint(t) for _, t in texts])
    for row in rows:
        alike = [i for i, t in texts if roots[plain_fingerprint(t)] == roots[row.fingerprint] and i is not None]
        assert row.component_id == min(alike, default=None)
    kept = simhash.drop_near_copies(docs).collect()
    assert len(kept) == len(set(roots.values())) and {r.root for r in kept} == {"n"}
    assert {r.component_id for r in rows} == {r.doc_id for r in kept}
    assert simhash.near_copies(docs.limit(0)).count() == simhash.drop_near_copies(docs.limit(0)).count() == 0
