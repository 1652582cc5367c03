"""Vector compression and near-duplicate vectors against plain versions of the same rules."""

import math

import numpy as np

from viplens.llm import vector_codes, vector_duplicates

ODD = [None, [], [math.nan] * 16, [None] + [1.0] * 15, [math.inf] * 16]


def table(spark, vectors, labels, odd=ODD):
    rows = [(i, [float(x) for x in v], lab) for i, (v, lab) in enumerate(zip(vectors, labels, strict=True))]
    rows += [(90_000 + i, v, 1) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)


def plain_codes(vectors, rounds=6):
    """Codes, errors and codebooks by measuring every entry in every round."""
    parts = np.floor(vectors.astype(np.float32).astype(float) * 4096).astype(int).reshape(len(vectors), 8, -1)
    codes, errors, books = [], 0, []
    for part in parts.transpose(1, 0, 2):
        book = part[:16].copy()
        for round_ in range(rounds + 1):
            distance = ((part[:, None] - book) ** 2).sum(2)
            code = distance.argmin(1)
            for entry in set(code) if round_ < rounds else ():
                book[entry] = part[code == entry].sum(0) // (code == entry).sum()
        codes.append(code)
        errors = errors + distance.min(1)
        books.append(book)
    return np.stack(codes, 1).tolist(), errors.tolist(), np.array(books)


def test_codes_equal_those_of_plain_rounds(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(800, 16)) / 4 + draw.integers(0, 3, (800, 1))
    vectors[::3] = vectors[0]  # a third of the rows are copies
    vectors[5] = 0
    for count in (800, 7):
        rows, books = vector_codes.encode(table(spark, vectors[:count], draw.integers(0, 3, count).tolist()))
        found = {r["vec_id"]: (r["code"], r["error"]) for r in rows.collect()}
        codes, errors, want = plain_codes(vectors[:count])
        assert found == dict(enumerate(zip(codes, errors, strict=True)))
        assert (books == want).all()


def test_no_vectors_give_no_codes(spark):
    rows, books = vector_codes.encode(table(spark, [], []))
    assert rows.columns == ["vec_id", "label", "code", "error"]
    assert rows.count() == 0 and books is None


def plain_groups(vectors, labels, cosine=0.98):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= cosine) & (np.array(labels)[:, None] == labels)
    np.fill_diagonal(linked, False)
    first = np.arange(len(vectors))
    while True:
        lower = np.minimum(first, np.where(linked, first, len(first)).min(1))
        if (lower == first).all():
            return linked.sum(1).tolist(), first.tolist()
        first = lower


def test_near_vectors_are_grouped(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", 50)  # so that a bucket is cut into blocks
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(900, 16))
    vectors[:300] = vectors[0] + draw.normal(size=(300, 16)) / 20  # a tight group of near copies
    vectors[300:320] = vectors[300]  # exact copies
    vectors[320:330] = 3 * vectors[330:340]  # the same directions
    vectors = vectors.astype(np.float32).astype(float)
    labels = [int(i % 40 == 7) for i in range(900)]
    rows = table(spark, vectors, labels, [*ODD, [0.0] * 16])
    unlabelled = spark.createDataFrame([(95_000 + i, vectors[0].tolist(), None) for i in range(2)], rows.schema)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vector_duplicates.near_vectors(rows.union(unlabelled)).collect()}
    links, first = plain_groups(vectors, labels)
    alone = [*range(90_000, 90_006), 95_000, 95_001]
    assert len(found) == 908 and all(found[i] == (0, i) for i in alone)
    assert [found[i][1] for i in range(900)] == first
    got, want = sum(found[i][0] for i in range(900)), sum(links)
    assert want > 50_000 and 0.998 * want <= got <= want


def test_repeated_rows_and_clashing_columns(spark):
    rows = spark.createDataFrame(
        [(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (None, [1.0, 0.1], 1), (4, [0.0, 1.0], 1)],
        "vec_id long, embedding array<double>, label int",
    )
    for name in ("node", "id", "v", "component_id"):
        rows = rows.withColumn(name, rows["vec_id"])
    found = sorted(map(tuple, vector_duplicates.near_vectors(rows).collect()), key=str)
    assert found == [(1, 2, 1), (1, 2, 1), (4, 0, 4), (None, 2, 1)]
    assert vector_duplicates.near_vectors(rows.limit(0)).count() == 0
