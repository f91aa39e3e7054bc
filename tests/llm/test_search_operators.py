"""Similarity operators against brute force, and held-out accuracy.  All texts are made up."""

import numpy as np

import corpus_pipeline
from tablelens.llm import decontamination, near_duplicates, repeats, toxicity, vector_search
from tablelens.llm.shingles import shingle_hashes

random = np.random.default_rng(3)
VOCABULARY = ["w%d" % n for n in range(400)]


def prose(n):
    return list(random.choice(VOCABULARY, n))


def test_near_duplicate_classes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1000)
    texts = [None, "", "one two", "One  two", "three"]
    for _ in range(8):
        base = prose(120)
        for edits in (0, 0, 1, 1, 2, 2, 3, 4, 5):
            copy = list(base)
            for at in random.integers(0, 120, edits):
                copy[at] = "edited%d" % at
            texts.append(" ".join(copy))
    rows = near_duplicates.near_duplicate_classes(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    group = np.arange(len(texts))
    sets = [set(shingle_hashes(text).tolist()) for text in texts]
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] == sets[b] or len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                group[group == group[a]] = group[b]
    want = {doc: int(np.flatnonzero(group == group[doc]).min()) for doc in range(len(texts))}
    assert {row.doc_id: row.class_id for row in rows} == want


def test_documents_without_an_own_id_stay(spark, tmp_path):
    a, b, c, d, e = (" ".join(prose(100)) for _ in range(5))
    rows = [(1, a), (None, a + " end"), (None, b), (None, b), (None, b + " end"), (None, c), (5, d), (5, e), (6, e + " end")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    classes = near_duplicates.near_duplicate_classes(documents).collect()
    assert sorted(map(str, map(tuple, classes))) == sorted(map(str, [
        (1, 1, 2), (None, 1, 2), *[(None, None, 3)] * 3, (None, None, 1), (5, 5, 1), (5, 5, 2), (6, 5, 2)]))
    kept = [tuple(row) for row in near_duplicates.without_near_duplicates(documents).collect()]
    assert len(kept) == 5 and {(1, a), (None, c), (5, d), (5, e)} < set(kept)
    assert {(None, b), (None, b + " end")} & set(kept)

    spark.createDataFrame([(0, c), (1, d)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_leaks(spark, documents, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, clean))) == sorted(str(row) for row in rows if row[1] not in (c, d))


def test_links_between_sets_left_out_of_different_groups():
    base, more = np.arange(100), np.arange(100, 126)
    grown = np.concatenate([base, more])
    # Similarities to the first set: 0.7, three times 0.794, and 0.813 for the last.
    sets = [base, base[:70], grown, grown, grown, np.concatenate([base, more[:18], np.arange(200, 205)])]
    assert near_duplicates.linked_documents([s.astype(np.uint64) for s in sets]).tolist() == [0, 1, 0, 0, 0, 0]


def test_links_equal_those_of_all_pairs():
    for _ in range(200):
        pool = random.permutation(60)
        sets = [np.unique(random.choice(pool[:random.integers(12, 30)], 25)).astype(np.uint64) for _ in range(25)]
        want = np.arange(len(sets))
        for a in range(len(sets)):
            for b in range(a):
                if len(np.intersect1d(sets[a], sets[b])) >= 0.8 * len(np.union1d(sets[a], sets[b])) - 1e-9:
                    low, high = sorted((want[a], want[b]))
                    want[want == high] = low
        assert near_duplicates.linked_documents(sets).tolist() == want.tolist()


def test_dart_signatures_estimate_weighted_similarity():
    elements = random.integers(0, 2 ** 63, 300).astype(np.uint64)
    a, b = random.uniform(0.5, 3, 300), random.uniform(0.5, 3, 300)
    signatures = [near_duplicates.dart_signature(elements, weights, 1024) for weights in (a, b)]
    want = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs(np.mean(signatures[0] == signatures[1]) - want) < 0.06


def test_repetition_inside_a_text_does_not_hide_a_near_copy():
    for _ in range(100):
        words = prose(200)
        once, often = (set(near_duplicates.band_keys(np.unique(shingle_hashes(" ".join(words * times))))) for times in (1, 10))
        assert once & often


def test_benchmark_items_inside_documents(spark):
    items = [prose(n) for n in (6, 12, 30, 55)] + [prose(3), []]
    documents = {n: prose(2000) for n in range(8)}
    documents[1][500:512] = items[1]
    documents[2][1900:1930] = items[2]
    documents[3][10:65] = items[3][:50] + prose(5)  # 46 of 51 shingles
    documents[4][10:65] = items[3][:20] + prose(5) + items[3][25:]  # 42 of 51
    documents[5][10:65] = items[3][:20] + prose(9) + items[3][29:]  # 38 of 51: too few
    documents[6] = items[4]
    documents[7] = []
    rows = decontamination.contained_items(
        spark.createDataFrame([(d, ", ".join(w).upper()) for d, w in documents.items()] + [(9, None)], "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(9, None)], "item_id long, text string"))
    assert sorted((row.doc_id, row.item_id) for row in rows.collect()) == [(1, 1), (2, 2), (3, 3), (4, 3), (6, 4)]


def test_items_of_few_words_inside_documents(spark):
    items = ["alpha", "beta gamma", "one two three four", "gamma beta"]
    documents = ["x y z alpha v w", "q r s t u v beta, Gamma", "beta x gamma y z one two three", "0 one two three four 5 6", "alpha"]
    tables = [spark.createDataFrame(list(enumerate(texts)), f"{name} long, text string")
              for name, texts in (("doc_id", documents), ("item_id", items))]
    rows = decontamination.contained_items(*tables).collect()
    assert sorted((row.doc_id, row.item_id) for row in rows) == [(0, 0), (1, 1), (3, 2), (4, 0)]


def test_vector_search_recall_and_odd_vectors(spark):
    centres = random.normal(size=(10, 32))
    vectors = centres[random.integers(0, 10, 3000)] + 0.5 * random.normal(size=(3000, 32))
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [None] * 32), (5004, [1.0, 2.0])]
    table = spark.createDataFrame([*enumerate(vectors.tolist()), *odd], "vec_id long, embedding array<double>")
    rows = vector_search.nearest_vectors(table, table.where("vec_id % 50 = 0")).toPandas()
    assert rows.vec_id.max() < 3000
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    found = [len(set(near.vec_id) & set(np.argsort(-scores[query])[:20])) / 20 for query, near in rows.groupby("query_id")]
    assert len(found) == 60 and np.mean(found) >= 0.9


def test_severity_on_held_out_texts():
    def text(bad):
        return " ".join(prose(150) + ["nasty%s" % random.choice(["", "est", "ness"])] * bad)

    grades = np.tile([0, 0, 0, 1, 2, 3], 200)
    table = toxicity.WordTable.of(text(2 * grade) for grade in grades)
    model = toxicity.fit(table, toxicity.severity_grades(table, grades > 0))
    over = model.exceeds(np.array([model.score(text(2 * grade)) for grade in grades]))
    assert np.mean((over[:, 0] > 0.5) == (grades > 0)) > 0.99
    assert list(model.thresholds) == sorted(model.thresholds)
    severity = over.sum(1)
    assert severity[grades == 3].mean() > severity[grades == 1].mean() + 1
    assert toxicity.fit(toxicity.WordTable.of([]), np.zeros(0, int)).score("any") == 0


def test_stages_keep_columns_that_share_names_with_their_own(spark, tmp_path):
    texts = [" ".join(prose(100)) for _ in range(3)]
    rows = [(1, texts[0], 10, "a", 1), (2, texts[0] + " end", 11, None, 2), (3, texts[1], 12, "c", 3), (None, texts[2], 13, "d", 4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, _row_key long, `left` string, `class` int")
    spark.createDataFrame([(0, texts[2])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = near_duplicates.without_near_duplicates(documents)
    cut = repeats.remove_repeats(documents)
    clean = corpus_pipeline.drop_leaks(spark, documents, str(tmp_path))
    assert kept.columns == cut.columns == clean.columns == documents.columns
    assert sorted(row._row_key for row in kept.collect()) == [10, 12, 13]
    assert sorted((row._row_key, row.text) for row in cut.collect()) == [
        (10, texts[0]), (11, " end"), (12, texts[1]), (13, texts[2])]
    assert sorted(row["class"] for row in clean.collect()) == [1, 2, 3]
