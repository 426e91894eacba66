"""Clusters described from a saved text run."""

from collections import defaultdict

import pytest

from quarry.plans import essays


def test_cluster_profiles_add_up(spark, small, tmp_path):
    store = str(tmp_path / "saved")
    rows = essays.essay_cluster_profiles(spark, small, store).collect()
    sexes = [r.sex for r in spark.read.parquet(f"{small}/profiles.parquet").select("sex").collect()]
    by_k = defaultdict(dict)
    for r in rows:
        by_k[r.k].setdefault(r.cluster, []).append(r)
    assert sorted(by_k) == [2, 3, 4, 10]
    for clusters in by_k.values():
        sizes = {c: terms[0].n_docs for c, terms in clusters.items()}
        assert sum(sizes.values()) == len(sexes)
        women = sum(sizes[c] * terms[0].share_f for c, terms in clusters.items())
        assert women == pytest.approx(sexes.count("f"))
        excess = defaultdict(float)
        for terms in clusters.values():
            assert sorted(t.rank for t in terms) == list(range(1, len(terms) + 1))
            for t in terms:
                excess[t.term] += t.n_docs * t.excess
        assert max(map(abs, excess.values())) < 1e-6
        assert {len(terms) for terms in clusters.values()} == {len(excess)}
