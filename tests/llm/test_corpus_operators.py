"""Corpus operators against brute force, round trips and held-out rows.

All texts, URLs and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import time
from itertools import combinations
import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from paneljet.llm import bpe, compression_rules, language_model, mixing, quality_model, toxicity_model
from paneljet.llm.components import connected_components
from paneljet.llm.jobs import tokenizer_file
from paneljet.llm.shingle_join import Similarity, compared_texts, keep_one_of_each, link_documents
from paneljet.llm.token_counts import COUNTS, CountTree, apply_edits, build_trees, count_edited
from paneljet.llm.url_filter import judge_urls
from paneljet.llm.vector_graph import audit_recall, link_vectors, vector_links

SCHEMA = "doc_id long, text string, lang string, source string, score string, id string, tokens string"


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return bpe.read_vocabulary(tokenizer_file("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def pieces() -> bytes:
    with open(tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def sentences(seed: int, count: int, words: str = "sun river stone quiet letter green morning paper window bread") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(words.split()) + str(rng.randrange(30)) * (rng.random() < 0.3) for _ in range(count))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, very long, repeated and oddly spaced texts, with columns that clash with results."""
    texts = [None, "", " \n\t ", "one", sentences(1, 60_000), "x" * 50_000, "a\x1cb \u00a0 漢字 <|endoftext|>", "same text", "same text"]
    rows = [(i, t, None, None, "clash", "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:] + [(None, "no id", "en", "s", None, None, None)], SCHEMA)


def operators(vocabulary: str, pieces: bytes) -> dict:
    flat = np.zeros(len(quality_model.STATISTICS))
    languages = language_model.LanguageModel(["en"], np.zeros((len(language_model.pieces_of(pieces)), 1)) - 10)
    return {
        "quality": lambda d: quality_model.score_quality(
            quality_model.document_statistics(d), quality_model.QualityModel(flat, None, None, 0.3)
        ),
        "rules": compression_rules.judge_documents,
        "links": link_documents,
        "toxicity": lambda d: toxicity_model.with_toxicity(d, toxicity_model.ToxicityModel(b" bad", b" good")),
        "mix": lambda d: mixing.mix_documents(
            sizes := d.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), mixing.source_targets(sizes)
        ),
        "encode": lambda d: bpe.decode_documents(bpe.encode_documents(d, vocabulary), vocabulary),
        "languages": lambda d: language_model.predict_languages(d, languages, pieces),
        "counts": lambda d: apply_edits(
            build_trees(d.withColumn("edits", F.expr("array(struct(5 start, 2 removed, 'new ' inserted))")), vocabulary), vocabulary
        ),
        "urls": lambda d: judge_urls(d, d.sparkSession.sql("SELECT 'a.com' host, '/' path, 'block' verdict"), url_column="text"),
    }


@pytest.mark.parametrize(
    "name", ["quality", "rules", "links", "toxicity", "mix", "encode", "languages", "counts", "urls"]
)
def test_odd_rows_and_empty_tables(odd_docs, vocabulary, pieces, name):
    run = operators(vocabulary, pieces)[name]
    rows = run(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    same = [tuple(r) for r in rows if r["doc_id"] == 8]
    assert len(same) == 2
    assert name == "mix" or same[0] == same[1]
    assert run(odd_docs.limit(0)).count() == 0


def test_quality_model_tells_junk_from_prose(spark):
    good = [(i, sentences(i, 30 + i % 90) + ".", 1) for i in range(300)]
    bad = [(1000 + i, "### " + " ".join(["WIN!!"] * (20 + i % 50)) + sentences(i, 5), 0) for i in range(150)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, label int")
    stats = quality_model.document_statistics(docs).join(docs.select("doc_id", "label"), "doc_id")
    model = quality_model.fit_quality_model(stats.where("doc_id % 3 <> 0"))
    held_out = quality_model.score_quality(stats.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["label"] == 1) for r in held_out]) > 0.97


def test_density_difference_matches_the_plain_formula():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3)) @ rng.normal(size=(3, 3))
    density = quality_model.ClassDensity.from_moments(200, x.sum(0), x.T @ x, 0.2)
    covariance = np.cov(x.T, bias=True) * 0.8
    covariance[np.diag_indices(3)] /= 0.8
    d = x - x.mean(0)
    expected = -0.5 * np.einsum("ni,ij,nj->n", d, np.linalg.inv(covariance), d) - 0.5 * np.log(np.linalg.det(covariance))
    assert np.allclose(density.log_density(x), expected)


def test_repeated_words_against_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randrange(40))]
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        again = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
        assert compression_rules.repeated_words(words) == len(again)


def test_compression_bands_reject_repetition_and_noise(spark):
    rng = random.Random(1)
    noise = " ".join("".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(9)) for _ in range(300))
    loop = " ".join(f"{i % 7} again and again" for i in range(400))
    prose = " ".join(sentences(i, 12, " ".join(str(rng.random())[2:8] for _ in range(400))) for i in range(40))
    rows = spark.createDataFrame([(0, prose), (1, noise), (2, loop)], "doc_id long, text string")
    assert [r["kept"] for r in compression_rules.judge_documents(rows).orderBy("doc_id").collect()] == [True, False, False]


def test_the_end_of_a_text_is_judged_as_a_chunk():
    rng = random.Random(3)
    start = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(2_048))
    text = (start + "again and " * 200)[:4_000].encode()
    allowed, whole, outside = compression_rules.CompressionBands().allows(text, zstandard.ZstdCompressor(level=3))
    assert 1.4 < whole < 3.2
    assert (allowed, outside) == (False, 0.5)


def brute_components(texts: dict, words: int, least: int) -> dict:
    sets = {}
    for i, text in texts.items():
        found = (text or "").encode().lower().split()
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    component = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
            x, y = sorted((component[a], component[b]))
            component = {i: x if c == y else c for i, c in component.items()}
    return component


@pytest.mark.parametrize(("words", "least", "few"), [(3, 90, 32), (5, 80, 2), (2, 60, 3)])
def test_links_against_brute_force(spark, words, least, few):
    rng = random.Random(words)
    passage = sentences(99, 30)
    texts = {0: None, 1: "", 2: "Two Words", 3: "two words"}
    for i in range(4, 120):
        base = sentences(i % 12, 60).split()
        for _ in range(rng.randrange(5)):
            base[rng.randrange(60)] = f"edit{rng.randrange(1000)}"
        texts[i] = " ".join(base) + (" " + passage if i % 3 == 0 else "")
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    linked = link_documents(docs, Similarity(words, least), few=few, block=7)
    assert {r["doc_id"]: r["component_id"] for r in linked.collect()} == brute_components(texts, words, least)
    assert keep_one_of_each(docs, linked).count() == len(set(brute_components(texts, words, least).values()))


def test_documents_without_copies_stay_in_their_partitions(spark):
    rows = [(i % 40 if i < 60 else None, sentences(i, 5)) for i in range(62)]
    docs = spark.createDataFrame(rows, "doc_id int, text string").repartition(6).withColumn("part", F.spark_partition_id()).localCheckpoint()
    linked = docs.select("doc_id", F.when(F.col("doc_id").between(1, 5), 0).otherwise(F.col("doc_id")).alias("component_id"))
    kept = keep_one_of_each(docs, linked).withColumn("now", F.spark_partition_id()).collect()
    wanted = [(i, text) for i, text in rows if i == 0 or i and i > 5]
    assert sorted((r["doc_id"], r["text"]) for r in kept) == sorted(wanted)
    assert all(r["now"] == r["part"] for r in kept)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_toxicity_on_held_out_rows(spark):
    rows = []
    for i in range(600):
        text = sentences(i, 40).split()
        if i % 5 == 0:
            text[i % 40] = ["dreadfool", "nastyhead"][i % 2]
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    sample = toxicity_model.training_sample(docs.drop("label"), docs.where("doc_id % 3 <> 0").select("doc_id", "label"))
    scored = toxicity_model.with_toxicity(docs, toxicity_model.fit_toxicity_model(sample)).where("doc_id % 3 = 0").collect()
    assert np.mean([(r["score"] >= 0.3) == (r["label"] == 1) for r in scored]) > 0.97


def test_toxic_words_of_a_small_language_are_learnt(spark):
    # Made-up words stand for toxic ones; the second language has a fiftieth of the documents.
    small = "rivo solen pedra calmo letra verdo manha papel janel panem"
    rows = []
    for i in range(4_000):
        rare = i % 50 == 7
        text = (sentences(i, 40, small) if rare else sentences(i, 40)).split()
        toxic = i % 4 == 3 if not rare else i % 100 == 7
        if toxic:
            text[i % 40] = "maldrixo" if rare else "dreadfool"
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity_model.fit_toxicity_model(toxicity_model.training_sample(docs.drop("label"), docs.select("doc_id", "label")))
    assert toxicity_model.coded(b"dreadfool") in model.toxic
    assert toxicity_model.coded(b"maldrixo") in model.toxic


def test_codes_of_equal_beginnings_are_equal():
    first, longer, inside = (toxicity_model.coded(word) for word in (b"Dreadfool!", b"dreadfools", b"undreadfool"))
    assert longer.startswith(first) and first[1:6] not in inside
    assert toxicity_model.coded(b"so dreadfool") == toxicity_model.coded(b"so") + first
    assert toxicity_model.coded(None) == toxicity_model.coded(b" ,") == toxicity_model.EDGE


def test_words_built_from_common_parts_are_not_toxic(spark):
    # Made-up words stand for toxic ones. Ordinary words of this language hold the same letters, but not at the front.
    parts, draw = "keit lich bar haft sam tum".split(), random.Random(5)
    rows = []
    for i in range(1_200):
        toxic = i % 6 == 0
        text = [draw.choice(parts) + draw.choice(parts) for _ in range(40)]
        text[i % 40] = ("" if toxic else draw.choice(parts)) + "grobian" + draw.choice(parts)
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    sample = toxicity_model.training_sample(docs.drop("label"), docs.where("doc_id % 5 <> 0").select("doc_id", "label"))
    scored = toxicity_model.with_toxicity(docs, toxicity_model.fit_toxicity_model(sample)).where("doc_id % 5 = 0")
    assert scored.where("(score >= 0.3) <> (label = 1)").count() == 0


def test_toxic_documents_come_first_in_a_full_sample(spark):
    docs = spark.range(1_000).selectExpr("id AS doc_id", "'text' AS text", "IF(id % 20 = 0, 1, 0) AS label")
    sample = toxicity_model.training_sample(docs.drop("label"), docs.select("doc_id", "label"), max_documents=200)
    found = {r["label"]: (r["count"], r["weight"]) for r in sample.groupBy("label", "weight").count().collect()}
    assert found == {1: (50, 1.0), 0: (150, pytest.approx(950 / 150))}


def test_mix_of_small_sources_comes_near_its_targets(spark):
    rng = np.random.default_rng(8)
    # Twenty sources of 50 documents, a few of which are very long.
    sizes = [(i, f"s{i // 50:02}", int(rng.lognormal(5, 1.4)) + 1) for i in range(1_000)]
    table = spark.createDataFrame(sizes, "doc_id long, source string, size long")
    mix = mixing.mix_documents(table, mixing.source_targets(table)).toPandas()
    taken = (mix["copies"] * mix["size"]).groupby(mix["source"]).sum() / mix.groupby("source")["target"].first()
    assert (abs(taken - 1) < 0.1).mean() >= 0.95


def test_drawing_a_mix_keeps_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a", 7, 8), (2, "b", 9, 9)], "doc_id long, text string, _id int, _copies int")
    mix = spark.createDataFrame([(1, 2), (2, 0)], "doc_id long, copies long")
    assert [tuple(r) for r in mixing.draw_mix(docs, mix).collect()] == [(1, "a", 7, 8)] * 2


def test_pivotal_method_keeps_totals_and_expectations():
    rng = np.random.default_rng(1)
    fractions = np.array([0.3, 0.4, 0.8, 0.7, 0.8])
    total = np.zeros(5)
    for _ in range(4_000):
        settled, left = mixing.settle(fractions, rng.random(5))
        assert left == -1
        assert settled.sum() == pytest.approx(3)
        total += settled
    assert np.allclose(total / 4_000, fractions, atol=0.04)


def test_settling_equal_fractions_keeps_words_and_expectations():
    rng = np.random.default_rng(2)
    sizes, total = np.array([900, 400, 390, 50, 20, 7, 1, 0]), np.zeros(8)
    for _ in range(6_000):
        settled, left = mixing.settle_equals(0.4, sizes, rng.random(9))
        assert settled @ sizes == pytest.approx(0.4 * sizes.sum())
        assert all(v in (0, 1) for i, v in enumerate(settled) if i != left)
        total += settled
    assert np.allclose(total / 6_000, 0.4, atol=0.03)


def test_mix_meets_targets_across_tree_levels(spark):
    sizes = spark.range(4_000).selectExpr(
        "id AS doc_id", "CASE WHEN id % 10 < 6 THEN 'big' WHEN id % 10 < 9 THEN 'mid' END AS source", "50 + id % 100 AS size"
    )
    targets = mixing.source_targets(sizes)
    mix = mixing.mix_documents(sizes, targets, group_rows=50, fan_in=4).toPandas()
    assert mix.groupby("source", dropna=False)["target"].first().sum() == pytest.approx(mix["size"].sum())
    for _, rows in mix.groupby("source", dropna=False):
        assert abs((rows["copies"] * rows["size"]).sum() / rows["target"].iloc[0] - 1) < 0.01
    assert mix["copies"].max() <= 3
    again = mixing.mix_documents(sizes.repartition(7), targets, group_rows=50, fan_in=4).toPandas()
    key = ["doc_id", "copies"]
    assert mix[key].sort_values("doc_id").values.tolist() == again[key].sort_values("doc_id").values.tolist()


def test_capped_targets_are_shared_out_again(spark):
    sizes = spark.createDataFrame([(1, "a", 1), (2, "b", 50), (3, "c", 49), (4, None, 0)], "doc_id long, source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": 3.0, "b": pytest.approx(97 * 2 / 3), "c": pytest.approx(97 / 3), None: 0.0}


def test_bpe_equals_the_tokenizers_library(vocabulary):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_str(vocabulary)
    codec = bpe.codec(vocabulary)
    rng = random.Random(2)
    parts = [*"abcdeth .,!?'s\n\t", "  ", "the", "ing", "é", "漢", "٣", "\x1f", "\u3000", "<|endoftext|>", "aaaa", "👩‍👧"]
    for _ in range(3_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(40)))
        ids = codec.encode(text)
        assert ids.tolist() == reference.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids).decode() == text


@pytest.mark.parametrize("letters", ["abcdefghijklmnopqrstuvwxyz", "abct", "éüñ漢"])
def test_long_words_without_a_space(vocabulary, letters):
    """Time must follow a word's length: these take over half a minute if each step back searches the rest again."""
    from tokenizers import Tokenizer

    text = "".join(random.Random(6).choices(letters, k=80_000))
    codec = bpe.codec(vocabulary)
    began = time.process_time()
    ids = codec.encode(text)
    assert time.process_time() - began < 5
    assert ids.tolist() == Tokenizer.from_str(vocabulary).encode(text, add_special_tokens=False).ids


def test_round_trip_over_several_batches(spark, vocabulary):
    docs = spark.range(2_500).selectExpr("id AS doc_id", "IF(id % 9 = 0, NULL, repeat(concat('é ', id), id % 7)) AS text").coalesce(1)
    both = bpe.encode_documents(docs, vocabulary, round_trip=True)
    apart = bpe.decode_documents(bpe.encode_documents(docs, vocabulary), vocabulary)
    assert sorted(both.collect()) == sorted(apart.collect())
    wanted = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    assert {r["doc_id"]: r["text"] for r in both.collect()} == wanted


def test_edited_counts_equal_counting_again(vocabulary):
    codec = bpe.codec(vocabulary)
    rng = random.Random(4)
    parts = [*"ab'st .!1\n\t", "  ", "the ", "\x1c", "\u00a0", "don't ", " paper"]
    for _ in range(300):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(2_000)))
        tree = CountTree.of(text, codec)
        for _ in range(4):
            text, _ = tree.edit(text, rng.randrange(2_100), rng.randrange(60), rng.choice(["", " x", "word", "\n\n"]), codec)
            assert tree.tokens == len(codec.encode(text))
    long = sentences(1, 20_000)
    tree = CountTree.of(long, codec)
    long, encoded = tree.edit(long, 60_000, 10, "a few words", codec)
    assert tree.tokens == len(codec.encode(long))
    assert encoded < 2_000


def test_counts_in_one_step_equal_those_of_kept_trees(spark, odd_docs, vocabulary):
    docs = odd_docs.withColumn("edits", F.expr("array(struct(5 start, 2 removed, 'new ' inserted), null)"))
    kept = apply_edits(build_trees(docs, vocabulary), vocabulary)
    once = count_edited(docs, vocabulary)
    assert once.columns == ["doc_id", "lang", "source", "score", "id", "tokens", *COUNTS]
    assert sorted(map(str, once.collect())) == sorted(map(str, kept.select(once.columns).collect()))


def test_url_rules_against_brute_force(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/e", "block"), ("net", "/e", "allow")]
    hosts = ["example.com", "WWW.example.com", "m.www.example.com", "notexample.com", "a.net", "net", "", "x.org"]
    urls = [f"https://{h}{p}" for h in hosts for p in ("", "/", "/en", "/en/", "/en/1?q=/es/", "/es#/en/", "/fr")] + [None, "no scheme", "a://b://c/d"]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = judge_urls(table, spark.createDataFrame(rules, "host string, path string, verdict string"), default="none")
    for row in found.collect():
        fits = [
            (len(h + p), len(h), v == "block", v)
            for h, p, v in rules
            if ("." + row["host"]).endswith("." + h) and row["path"].startswith(p)
        ]
        assert row["verdict"] == (max(fits)[-1] if fits else "none"), row


def test_languages_on_held_out_rows(spark, pieces):
    words = {"en": "the river and quiet morning with stone", "de": "der Fluss und ruhiger Morgen mit Stein", "xx": "zor vakka imli quetzo brin"}
    rows = [(i, sentences(i, 12, words[lang]), lang) for i, lang in enumerate([*words] * 40)] + [(900, "12 34 !", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_model.fit_language_model(docs.where("doc_id % 4 <> 2"), pieces)
    found = language_model.predict_languages(docs, model, pieces).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert all(r["lang_pred"] == ("und" if r["doc_id"] == 900 else r["lang"]) for r in found)


def test_forward_sum_counts_every_segmentation(pieces):
    vocabulary = language_model.pieces_of(pieces)
    lattice = language_model.Lattice.of([b"there", b"a"], vocabulary)
    weights = np.linspace(0.1, 1, len(vocabulary))[:, None]
    every = {p: vocabulary.automaton.get(p) for p in {" there"[i:j] for i in range(6) for j in range(i + 1, 7)} if p in vocabulary.automaton}

    def total(text: str) -> float:
        return 1.0 if not text else sum(weights[i, 0] * total(text[len(p) :]) for p, i in every.items() if text.startswith(p))

    assert lattice.forward(weights)[lattice.last[0], 0] == pytest.approx(total(" there"))


def test_vector_links_against_brute_force(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1_500, 24))
    x[700:1_000] = x[rng.integers(0, 40, 300)] + 0.12 * rng.normal(size=(300, 24))
    x[1_000:1_100] = x[5]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2_000, None), (2_001, [0.0] * 24), (2_002, [float("nan")] * 24), (2_003, [1.0, 2.0]), (2_004, [None, 1.0])]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.95).toPandas().set_index("vec_id")
    unit = x.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    counts = found["n_links"].to_numpy()[np.argsort(found.index)]
    assert (counts[:1_500] <= links).all()
    assert counts[:1_500].sum() > 0.95 * links.sum()
    assert (found.loc[2_000:, "n_links"] == 0).all()
    assert found.loc[2_000:, "kept"].all()


def test_links_agree_on_both_sides(spark):
    """Two hundred groups of 20 close vectors, made up, over many cells."""
    rng = np.random.default_rng(7)
    x = (np.repeat(rng.normal(size=(200, 64)), 20, axis=0) + 0.21 * rng.normal(size=(4_000, 64))).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    linked = link_vectors(rows, 0.95).cache()
    found = linked.toPandas().set_index("vec_id").sort_index()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    assert found["n_links"].sum() % 2 == 0
    alone = found["n_links"] == 0
    assert (found.loc[alone, "component_id"] == found.index[alone]).all()
    assert not set(found.loc[~alone, "component_id"]) & set(found.index[alone])
    assert found["n_links"].sum() >= 0.95 * links.sum()
    assert audit_recall(rows, linked, sample=10_000) == pytest.approx(found["n_links"].sum() / links.sum(), abs=0.01)
    assert audit_recall(rows.limit(0), linked) is None and link_vectors(rows.limit(0)).count() == 0


def test_links_of_a_large_group_of_close_vectors(spark):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=64) + 0.17 * rng.normal(size=(8_000, 64))).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = link_vectors(rows, 0.95).toPandas().sort_values("vec_id")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    assert links.mean() > 4_000
    assert found["n_links"].sum() == pytest.approx(links.sum(), rel=0.01)
    assert (found["component_id"] == 0).all()


def test_blocks_of_a_large_cell_meet_once(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=16) + 0.1 * rng.normal(size=(700, 16))).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist(), 1 + i % 3) for i, v in enumerate(x)], "id long, vector array<float>, copies long")
    found = vector_links(rows, 0.95, max_pivots=1, block=90).toPandas()
    copies = 1 + np.arange(700) % 3
    assert (found.groupby("id")["near"].sum().sort_index().to_numpy() == copies.sum() - copies).all()
    assert found["other"].notna().sum() < 700 * 2 * 8


def test_candidates_are_compared_by_texts_that_take_less_room_than_their_shingles(spark):
    texts = [sentences(seed, 1_500) for seed in range(20)]
    rows = [(2 * i + copy, text + " end" * copy) for i, text in enumerate(texts) for copy in (0, 1)]
    docs = spark.createDataFrame(rows, "id long, text string").cache()
    packed = compared_texts(docs, docs.select("id").where("id < 30"))
    assert packed.count() == 30
    assert packed.agg(F.sum(F.octet_length("text"))).first()[0] < 30 * 1_500 * 8 / 2
    found = link_documents(docs, id_column="id").collect()
    assert {(r["id"], r["component_id"]) for r in found} == {(i, i - i % 2) for i, _ in rows}
