"""Vector codes against a plain version that compares every part with every entry."""

import hashlib
import random

import numpy as np
import pytest

from streamlens.llm.vectors import codebook_digest, compress_vectors, with_label_error

SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>, label INT, code STRING"


def _plain(rows):
    """(codes and errors by id, codebooks) by comparing everything in every round."""
    kept = {i: [int(4096 * x // 1) for x in v] for i, v, *_ in rows
            if v is not None and all(x is not None and abs(x) < float("inf") for x in v)}
    width = len(next(iter(kept.values()))) // 8
    cut = {i: [v[p * width:(p + 1) * width] for p in range(8)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:16]] for p in range(8)]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda part, book: min(range(len(book)), key=lambda j: (apart(part, book[j]), j))
    for _ in range(6):
        for p, book in enumerate(books):
            held = [[] for _ in book]
            for parts in cut.values():
                held[nearest(parts[p], book)].append(parts[p])
            books[p] = [[sum(x) // len(own) for x in zip(*own)] if own else entry for own, entry in zip(held, book)]
    codes = {}
    for i, parts in cut.items():
        best = [nearest(parts[p], books[p]) for p in range(8)]
        codes[i] = "".join(f"{j:02x}" for j in best), sum(apart(parts[p], books[p][j]) for p, j in enumerate(best))
    return codes, books


@pytest.mark.parametrize("count,dims,spread", [(400, 32, 0.2), (300, 16, 0.001), (5, 8, 1.0), (200, 64, 3000.0)])
def test_codes_equal_full_comparison(spark, count, dims, spread):
    draw = random.Random(count)
    centres = [[draw.gauss(0, spread) for _ in range(dims)] for _ in range(12)]
    as_float = lambda v: [float(np.float32(x)) for x in v]
    rows = [(i * 3, as_float([c + draw.gauss(0, spread / 4) for c in draw.choice(centres)]),
             draw.choice([None, 1, 2]), "a column of the same name") for i in range(count)]
    rows += [(10_000 + i, rows[i % 3][1], 1, None) for i in range(40)]  # equal vectors
    rows += [(-1, None, 1, ""), (-2, [None] * dims, 1, ""), (-3, [float("nan")] + [0.0] * (dims - 1), 1, ""),
             (-4, [float("-inf")] * dims, None, "")]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    codes, plain_books = _plain(rows)
    assert books.tolist() == plain_books
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == codes
    assert codebook_digest(books) == hashlib.sha256(
        ",".join(str(x) for book in plain_books for entry in book for x in entry).encode()).hexdigest()
    labels = {i: label for i, _, label, _ in rows}
    for row in with_label_error(coded).collect():
        assert row.label_error == sum(e for i, (_, e) in codes.items() if labels[i] == labels[row.vec_id])


def test_empty_and_uneven_vectors(spark):
    coded, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert coded.count() == 0 and with_label_error(coded).count() == 0 and books.size == 0
    rows = [(1, [], None, ""), (2, [1.0, 2.0], None, ""), (3, [0.5] * 9, 4, ""), (4, [1e30] * 9, 4, "")]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    assert books.shape == (8, 4, 2)
    assert {r.vec_id: r.error for r in coded.collect()} == {1: 0, 2: 0, 3: 0, 4: 0}
