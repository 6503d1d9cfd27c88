"""Links between embeddings against all cosines computed directly."""

import math

import numpy as np

from tidyload.llm.similar_vectors import embedding_links, encode, estimate, similar_vectors


def brute(rows, threshold=0.93):
    good = [(i, np.array(v, float), label) for i, v, label in rows
            if label is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links = {i: set() for i, _, _ in rows}
    for k, (i, x, a) in enumerate(good):
        for j, y, b in good[:k]:
            if a == b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold:
                links[i].add(j)
                links[j].add(i)
    out = {}
    for i in links:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(links[i]), min(seen), i == min(seen))
    return out


def test_query_equals_all_cosines(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert {r[0]: tuple(r)[1:] for r in embedding_links(spark, folder).collect()} == brute(rows)


def test_estimates_are_unbiased_within_bounds():
    rng = np.random.default_rng(5)
    x = rng.standard_normal((400, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    _, factors = encode(x, 4)
    guess, error = estimate(x, factors, x)
    off = (guess - x @ x.T)[~np.eye(400, dtype=bool)]
    assert abs(off.mean()) < 0.01 and (np.abs(guess - x @ x.T) < 5 * error + 1e-9).mean() > 0.9999


def test_odd_rows_and_large_groups(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((3, 16))
    rows = [(i, (base[i % 3] * (i % 5 + 1) + 0.35 * rng.standard_normal(16)).tolist(), i % 2) for i in range(150)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 0), (202, rows[0][1], None), (203, None, 0), (204, [], 0), (205, [0.0] * 16, 0),
             (206, [1.0, None], 0), (207, [math.nan] * 16, 0), (208, [math.inf, 1.0], 0), (209, [1.0, 0.0], 0), (210, [5.0, 0.1], 0),
             (211, [1e-200] * 16, 1), (212, [1e200] * 16, 1)]
    d = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, n_links int")
    got = similar_vectors(d, block=20).collect()
    want = brute([r for r in rows if r[0] < 211])
    assert {r.vec_id: tuple(r)[1:] for r in got} == {**want, 211: (1, 211, True), 212: (1, 211, False)}
    assert similar_vectors(d.limit(0)).count() == 0
