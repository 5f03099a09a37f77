"""Vector codes against a search of all entries."""

import hashlib

import numpy as np
import pytest

from railscope.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows):
    """Codes, errors and the codebooks' digest, by comparing every part with every entry."""
    rows = sorted((row for row in rows if row[1] and len(row[1]) == 32 and all(x is not None and np.isfinite(x) for x in row[1])),
                  key=lambda row: (row[0] is not None, row[0], row[1]))
    parts = np.floor(256 * np.array([row[1] for row in rows], dtype=np.float32).astype(float)).astype(int).reshape(len(rows), 16, 2)
    books = parts[:64].transpose(1, 0, 2).copy()

    def assign():
        distances = ((parts[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        return distances.argmin(axis=2), distances.min(axis=2).sum(axis=1)

    for _ in range(2):
        codes, _ = assign()
        for part in range(16):
            for entry in set(codes[:, part]):
                books[part, entry] = parts[codes[:, part] == entry, part].sum(axis=0) // (codes[:, part] == entry).sum()
    codes, errors = assign()
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return [(row[0], bytes(code.tolist()).hex(), int(error), int(sum(e for r, e in zip(rows, errors) if r[2] == row[2])), digest)
            for row, code, error in zip(rows, codes, errors)]


def vectors(count):
    random = np.random.default_rng(4)
    held = [(i, random.normal(size=32).round(1).tolist(), (None, 1, 2)[i % 3], "own") for i in range(count)]
    odd = [None, [], [1.0], [None] * 32, [float("nan")] * 32, [1.0] * 31 + [float("inf")], [1.0] * 16]
    return held + [(1000 + i, vector, 1, "own") for i, vector in enumerate(odd)] + held[:2] * 30


@pytest.mark.parametrize("count", [300, 20])
def test_codes_equal_a_search_of_all_entries(spark, count):
    rows = vectors(count)
    got = vector_codes.compression_report(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect())) == sorted(plain(rows))


def test_search_finds_the_nearest_entry_and_the_lower_of_equals():
    random = np.random.default_rng(5)
    for width, spread in ((1, 4), (3, 6), (4, 500)):
        entries, parts = random.integers(-spread, spread, (64, width)), random.integers(-spread, spread, (2000, width))
        best, error = vector_codes.nearest(vector_codes.Lists.of(entries), parts)
        distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (best == distances.argmin(axis=1)).all() and (error == distances.min(axis=1)).all()


def test_decoded_vectors_are_near_the_original(spark):
    frame = vector_codes.same_length(spark.createDataFrame(vectors(300), SCHEMA))
    codebooks = vector_codes.fit_codebooks(frame)
    for row in vector_codes.encode_vectors(frame, codebooks).limit(20).collect():
        lost = ((vector_codes.decoded(row.compressed.code, codebooks) - np.array(row.embedding)) ** 2).sum()
        assert lost == pytest.approx(row.compressed.error / 256**2, abs=0.2)


def test_no_usable_vectors(spark):
    frame = spark.createDataFrame(vectors(0), SCHEMA)
    assert vector_codes.compression_report(frame.where("size(embedding) = 1 or embedding is null")).count() == 0
