"""Linked embeddings against all exact cosines."""

import numpy as np

from marketlens.llm.embedding_neighbours import Hashing, link_neighbours


def test_links_match_all_cosines(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(260, 48))
    # clusters of near copies around 60 of the vectors, one of them large
    near = np.concatenate([base[i % 60] + draw.normal(size=(1, 48)) * 0.25 for i in range(180)] + [base[0] + draw.normal(size=(300, 48)) * 0.2])
    x = np.concatenate([base, near, base[:5]]).astype(np.float32)
    rows = [(int(i), v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(900, None, ""), (901, [0.0] * 48, ""), (902, [float("nan")] * 48, ""), (903, [], ""), (904, [None] + [1.0] * 47, ""), (905, [1.0, 2.0], ""), (906, [2.0, 4.0], ""), (0, x[0].tolist(), "")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, bucket string")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    np.fill_diagonal(links, False)
    for how in (Hashing(), Hashing(chunk_rows=50)):
        out = link_neighbours(vectors, how).toPandas()
        assert len(out) == len(rows)
        got = out.drop_duplicates().set_index("vec_id")
        assert (got.n_links[range(len(x))].to_numpy() <= links.sum(axis=1)).all()
        assert got.n_links[range(len(x))].sum() >= 0.98 * links.sum()
        assert got.loc[[900, 901, 902, 903, 904]].n_links.sum() == 0 and got.component_id[906] == 905
        assert (got.kept == (got.index == got.component_id)).all()
        for a, b in np.argwhere(links):
            if got.n_links[a] == links[a].sum():
                assert got.component_id[a] == got.component_id[b]
    assert link_neighbours(vectors.limit(0)).count() == 0
