"""Vector codes against plain scans of whole codebooks. All vectors are made up."""

import math

import numpy as np
import pytest

from ledgerflow.llm import part_codes

VECTORS = "vec_id long, embedding array<float>, label int"


def plain_codes(whole, parts, entries, rounds):
    """Codes, errors and codebooks with every distance worked out in every round."""
    ids = sorted(whole)
    data = np.array([whole[i] for i in ids], dtype=np.int64).reshape(len(ids), parts, -1)
    books = data[:entries].copy()
    for step in range(rounds + 1):
        far = ((data[:, None] - books[None]) ** 2).sum(axis=3)
        code = far.argmin(axis=1)
        if step < rounds:
            for part in range(parts):
                for entry in range(len(books)):
                    own = data[code[:, part] == entry, part]
                    if len(own):
                        books[entry, part] = own.sum(axis=0) // len(own)
    error = far.min(axis=1).sum(axis=1)
    return {i: (c.tolist(), e) for i, c, e in zip(ids, code, error.tolist())}, books.transpose(1, 0, 2)


@pytest.mark.parametrize("rounds,scale", [(2, 1.0), (5, 0.05), (3, 9000.0)])
def test_codes_equal_full_scans(spark, rounds, scale):
    draw = np.random.default_rng(rounds)
    centres = draw.normal(size=(9, 8))
    vectors = (centres[draw.integers(0, 9, 400)] + draw.normal(size=(400, 8)) * 0.2) * scale
    vectors[50:60] = vectors[3]
    rows = [(i * 3, v.astype(np.float32).tolist(), i % 4 or None) for i, v in enumerate(vectors)]
    odd = [(-9, None, 1), (-8, [1.0] * 7 + [None], 1), (-7, [math.nan] * 8, 1), (-6, [math.inf] * 8, 1), (-5, [], 1),
           (5, [1.0, 2.0], 1), (None, [1.0] * 8, 1)]
    frame = spark.createDataFrame(rows + odd, VECTORS).repartition(3)
    coded, books = part_codes.encode_vectors(part_codes.whole_vectors(frame), 4, 10, rounds)
    whole = {i: [math.floor(256 * x) for x in v] for i, v, _ in rows}
    codes, expected = plain_codes(whole, 4, 10, rounds)
    assert {r.vec_id: (r.entries, r.error) for r in coded.collect()} == codes
    assert (books == expected).all()


def test_bounds_save_scans():
    """Of parts in clear groups, hardly any is compared with the whole codebook again."""
    draw = np.random.default_rng(1)
    centres = draw.integers(-4000, 4000, (20, 4))
    parts = centres[np.arange(3000) % 20] + draw.integers(-20, 20, (3000, 4))
    history, state = [parts[None, :20]], [np.zeros(3000, t) for t in (np.int32, np.int64, np.float32, np.int32)]
    assert part_codes.assign_part(parts, history, 0, *state) == 3000
    history.append(np.array([[parts[state[0] == e].sum(axis=0) // 150 for e in range(20)]]))
    assert part_codes.assign_part(parts, history, 0, *state) < 30


def test_empty_table_and_uneven_parts(spark):
    none = part_codes.whole_vectors(spark.createDataFrame([], VECTORS))
    assert part_codes.encode_vectors(none)[0].count() == 0
    uneven = part_codes.whole_vectors(spark.createDataFrame([(1, [1.0] * 9, 1)], VECTORS))
    with pytest.raises(ValueError):
        part_codes.encode_vectors(uneven, 4)
