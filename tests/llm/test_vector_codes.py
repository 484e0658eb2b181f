"""Vector codes against a plain search over all entries."""

import numpy as np

from tabletalk.llm import vector_codes
from tabletalk.llm.queries import embedding_codes


def brute_force(x: np.ndarray, parts: int = 8, entries: int = 16, rounds: int = 6):
    x = x.reshape(len(x), parts, -1).transpose(1, 0, 2)
    books = [[list(map(int, v)) for v in part[:entries]] for part in x]

    def assign(part, book):
        distances = [[sum((int(a) - b) ** 2 for a, b in zip(v, e)) for e in book] for v in part]
        return [min(range(len(book)), key=lambda i: (d[i], i)) for d in distances], [min(d) for d in distances]

    for _ in range(rounds):
        for part, book in zip(x, books):
            code, _ = assign(part, book)
            for e in range(len(book)):
                mine = [v for v, c in zip(part, code) if c == e]
                if mine:
                    book[e] = [int(sum(map(int, column))) // len(mine) for column in zip(*mine)]
    found = [assign(part, book) for part, book in zip(x, books)]
    codes = ["".join(f"{f[0][i]:02x}" for f in found) for i in range(x.shape[1])]
    return codes, [sum(f[1][i] for f in found) for i in range(x.shape[1])], np.array(books)


def vectors(n: int) -> np.ndarray:
    random = np.random.default_rng(3)
    centres = random.normal(0, 0.2, (6, 16))
    return (centres[random.integers(0, 6, n)] + random.normal(0, 0.03, (n, 16))).astype(np.float32)


def test_codes_equal_brute_force(spark, scratch):
    v = vectors(300)
    v[50] = v[3]  # a copy, and so a tie
    rows = [(i, x.tolist(), i % 3 if i % 7 else None) for i, x in enumerate(v)]
    bad = [(900, None, 1), (901, [float("nan")] * 16, 1), (-5, [float("inf")] + [0.0] * 15, 1), (903, [None] * 16, 1)]
    table = spark.createDataFrame(rows + bad, "vec_id long, embedding array<float>, label int").repartition(5)
    table.write.parquet(f"{scratch}/embeddings.parquet")
    codes, errors, books = brute_force(vector_codes.to_integers(v))
    labels = {}
    for (_, _, label), e in zip(rows, errors):
        labels[label] = labels.get(label, 0) + e
    found = {r.vec_id: r for r in embedding_codes(spark, scratch).collect()}
    assert set(found) == set(range(300))
    for i, _, label in rows:
        assert (found[i].code, found[i].error, found[i].label_error) == (codes[i], errors[i], labels[label])
    assert found[0].codebooks_sha256 == vector_codes.Codebooks(books, books).digest()


def test_pivots_spare_most_exact_distances():
    x = vector_codes.to_integers(vectors(4000))
    entries = x[:16]
    pivots = vector_codes.choose_pivots(entries)
    to_pivots = vector_codes._distances(x, pivots).astype(np.float32).astype(np.float64)
    code, distance, measured = vector_codes.nearest(x, to_pivots, entries, pivots)
    every = ((x[:, None] - entries[None]) ** 2).sum(axis=2)
    assert (code == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert measured < every.size / 2


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>, code string"
    one = spark.createDataFrame([(4, [0.5] * 8, "x"), (4, [0.5] * 8, "x")], schema)
    rows, _ = vector_codes.encode(spark, one, keep=("code",))
    assert [(r.row.code, r.code, r.error) for r in rows.collect()] == [("x", "00" * 8, 0)] * 2
    assert vector_codes.encode(spark, one.limit(0))[0].count() == 0
