"""Corpus operators against brute force, round trips and held-out cases. All texts and vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from vitrine.llm import decontamination, embedding_forest, jaccard_join, language, license_scan, packing, personal_data, token_counts, toxicity, url_filter
from vitrine.llm.components import connected_components
from vitrine.llm.tokens import WordEncoder, tokenizer_file

ODD = [None, "", "   ", "\n\t", "a", "...", "ΑΣ İstanbul's DON'T", "x" * 5000, "<|endoftext|> a<|endoftext|>b", "é" * 40 + " é ́x", "1234   5.6,7", "ab, cd.. ef!?   gh"]


def prose(seed: int, n: int, words: str = "river stone cloud apple engine window garden silver paper candle mountain letter") -> str:
    r = random.Random(seed)
    return " ".join(r.choice(words.split()) + r.choice(["", "", "", ",", "."]) for _ in range(n))


def documents(spark, texts: list, **more):
    """Documents 0, 1, ... with an extra column whose name clashes with the operators' own."""
    rows = [(i, t, None, *(v[i] for v in more.values())) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n string" + "".join(f", {k} string" for k in more))


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_file())


def test_token_counts_equal_the_library_at_every_prefix(spark, tokenizer):
    texts = [*ODD, prose(1, 3000), prose(2, 50)]
    count = lambda t: len(tokenizer.encode(t or "", add_special_tokens=False).ids)
    for r in token_counts.token_budget(documents(spark, texts), tokenizer_file(), 100).collect():
        text = texts[r["doc_id"]] or ""
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), count(text), count(text) > 100)
        assert count(text[:r["fit_chars"]]) <= 100
    encoder = WordEncoder(tokenizer_file(), max_chunks=5)  # a tiny memory must not change results
    text = "Don't panic, the café's 12 unbelievable engines (really)."
    table = token_counts.PrefixCounts.of([text], encoder)[0]
    assert [table.at(k, text, encoder) for k in range(len(text) + 1)] == [count(text[:k]) for k in range(len(text) + 1)]
    stored = {r["doc_id"]: r["counts"] for r in token_counts.prefix_counts(documents(spark, texts), tokenizer_file()).collect()}
    assert all((stored[i][-1] if stored[i] else 0) == count(t) for i, t in enumerate(texts))


def test_words_before_any_punctuation_are_encoded_together(tokenizer, monkeypatch):
    singly = []
    learn_each = WordEncoder._learn_each
    monkeypatch.setattr(WordEncoder, "_learn_each", lambda self, texts: (singly.extend(texts), learn_each(self, texts))[1])
    chunks = ["river;", "stone)", "café'", "lamp:", "Σίσυφοσ", "ΟΔΟΣ", "İstanbul!", "house", "house", "#1", "o'clock", "..."]
    encoder = WordEncoder(tokenizer_file())
    assert encoder.encode(chunks) == [np.array(tokenizer.encode(c, add_special_tokens=False).ids, "<u4").tobytes() for c in chunks]
    assert not {"river;", "stone)", "café'", "lamp:"} & set(singly)


def test_packing_places_every_token_once(spark, tokenizer):
    texts = [*ODD, *(prose(i, 10 * i) for i in range(60)), prose(1, 3000), prose(1, 3000)]
    rows = packing.pack(documents(spark, texts).repartition(3), tokenizer_file(), capacity=256).toPandas()
    for doc_id, own in rows.groupby("doc_id"):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 1], "<u4")
        own = own.sort_values("piece")
        assert own["start"].tolist() == list(range(0, len(ids), 256)) and own["length"].sum() == len(ids)
        assert all(zlib.crc32(ids[s:s + n].tobytes()) == c for s, n, c in zip(own["start"], own["length"], own["ids_crc32"]))
    for _, bin_ in rows.sort_values("offset").groupby("sequence_id"):
        assert bin_["offset"].tolist() == [0, *bin_["length"].cumsum()[:-1]] and bin_["length"].sum() <= 256
    assert rows["doc_id"].nunique() == len(texts) and rows["sequence_id"].nunique() <= 1.05 * rows["length"].sum() / 256 + 2
    assert packing.pack(documents(spark, []), tokenizer_file()).count() == 0


def test_language_of_held_out_texts(spark):
    words = {"en": "the and that which house with from would their", "de": "der und nicht haus mit schon zwischen wurde ihre", "fr": "le et que maison avec depuis serait leurs toujours"}
    langs = [*words] * 20
    train = documents(spark, [prose(i, 30, words[k]) for i, k in enumerate(langs)] + ["lost", None], lang=[*langs, None, "en"])
    model = language.fit(train, tokenizer_file("piece_bpe_32k.model"))
    tests = [prose(99, 8, words[k]) for k in words] + [None, "½ 10²", "①② 3 !", "漢" * 400 + "the", "the " * 3000]
    got = {r["doc_id"]: r for r in language.identify(documents(spark, tests), model).collect()}
    assert [got[i]["lang_pred"] for i in range(6)] == [*words, "und", "und", "und"] and got[7]["lang_pred"] == "en"
    assert all(0 <= r["score"] <= 1 for r in got.values())
    nothing = language.identify(documents(spark, tests), language.fit(train.limit(0), tokenizer_file("piece_bpe_32k.model")))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_word_likelihood_sums_all_segmentations():
    import pandas as pd

    counts = pd.DataFrame([("x", p, n) for p, n in {"▁": 3.0, "▁a": 5.0, "a": 2.0, "b": 4.0, "ab": 6.0, "▁ab": 1.0, "ba": 2.0}.items()], columns=["lang", "piece", "n"])
    model = language.PieceModel(counts)
    total = counts["n"].sum() + language.SMOOTHING * len(counts)
    p = {r.piece: (r.n + language.SMOOTHING) / total for r in counts.itertuples()}
    for word in ("a", "ab", "aba", "abba"):
        s, expected = "▁" + word, 0.0
        for cuts in itertools.product([0, 1], repeat=len(s) - 1):
            parts = "".join(c + "|" * k for c, k in zip(s, [*cuts, 0])).split("|")
            expected += np.prod([p.get(x, 0.0) for x in parts])
        assert np.exp(model.score_words([word])[0, 0]) == pytest.approx(expected)


def test_disguised_insults_are_restored_and_scored(spark):
    insult, texts, toxic = "zorbleck", [], []  # an invented insult
    for i in range(120):
        bad = i % 4 == 0
        texts.append(prose(i, 40) + (f" you {insult} go away" if bad else " you may go away"))
        toxic.append(str(int(bad)))
    docs = documents(spark, texts, toxic=toxic)
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    tests = ["hello z0rbl3ck there", "a zorrrrbleck!", "z o r b l e c k", "hello there, good friend", "", None, "a a a a a a " * 500, "$$$ 1234 +++"]
    got = [r["score"] for r in toxicity.score(documents(spark, tests), *model).orderBy("doc_id").collect()]
    assert min(got[:3]) >= 0.7 > max(got[3:]) and all(0 <= s <= 1 for s in got)


def test_disguises_at_any_place_are_restored():
    # Made-up words, deliberately disguised.
    text = prose(1, 3000) + " a zorbless zorbit zob " * 300
    grams: dict = {}
    for c in toxicity._stretches(iter([text])):
        for a, b, d in zip(c.tolist(), c[1:].tolist(), c[2:].tolist()):
            k = (a << 42) + (b << 21) + d
            grams[k] = grams.get(k, 0) + 1
    restorer = toxicity.Restorer(toxicity.CharacterModel(grams))
    cases = {"zorble$$": "zorbless", "zorbi+": "zorbit", "zorbi+!!": "zorbit", "zoorbiit": "zorbit", "z o b": "zob", "2 z 0 r b ! t": "zorbit", "a z o r b i t": "zorbit", "z o r b i t a": "zorbit",
             "zo" + "r" * 90 + "bit": "zorbit", "z o r b i t z o r b l e s s": "zorbless", "z o r b i t " * 30: "zorbit"}
    for disguise, word in cases.items():
        assert word in restorer.words(f"river {disguise} stone"), disguise


def brute_groups(texts: list) -> list[tuple[int, int]]:
    upper = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = [re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(upper)) for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((group[a], group[b]))
            group = [x if g == y else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_similar_documents_equal_brute_force(spark):
    texts = [*ODD, "A", "one two three", "ONE two  three", "Éa b c d e", "éa b c d e"]
    for seed in range(12):  # chains of small edits around the limit, and copies
        words = prose(seed, 60).split()
        for _ in range(8):
            words = list(words)
            words[random.Random(len(texts)).randrange(len(words))] = f"w{len(texts)}"
            texts += [" ".join(words)] * (1 + len(texts) % 2)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_documents(documents(spark, texts)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_groups(texts)
    assert jaccard_join.similar_documents(documents(spark, [])).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (3, 2), (500, 500)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {k: 100 for k in range(101, 140)}


def test_benchmark_items_in_long_documents(spark):
    items = [prose(1000 + i, 12 + 3 * i, " ".join(f"q{i}w{k}" for k in range(30))) for i in range(12)]
    texts = [prose(i, 4000) + " " + items[i].upper() + " " + prose(i, 2000) for i in range(12)] + [prose(77, 3000), items[3][:len(items[3]) // 2], None, ""]
    bench = spark.createDataFrame([(i, t) for i, t in enumerate([*items, "too short", None, ""])], "item_id long, text string")
    found = decontamination.find_items(documents(spark, texts), bench, items_at_once=5)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i in range(12)}
    assert decontamination.find_items(documents(spark, texts), bench.limit(0)).count() == 0


def test_small_items_are_never_missed(spark):
    items = [f"q{i} r{i} s{i} t{i} u{i}" + f" v{i} w{i}" * (i % 2) for i in range(300)]
    texts = [f"{prose(i, 400)} {item} {prose(i + 1, 300)}" for i, item in enumerate(items)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(documents(spark, texts), bench).collect()} == {(i, i) for i in range(300)}


def test_unknown_languages_are_dropped(spark):
    import corpus_pipeline

    words = {"en": "the and that which house with from would their", "de": "der und nicht haus mit schon zwischen wurde ihre"}
    langs = [*words] * 40
    texts = [prose(i, 10 + 5 * i, words[k]) for i, k in enumerate(langs)] + [prose(1, 400, "een het niet wij zijn voor naar deze jullie"), prose(2, 300, "jest się nie został przez tylko który bardzo")]
    docs = documents(spark, texts, lang=[*langs, None, None])
    assert {r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()} == set(range(80))


def test_similar_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_forest, "NODE_ROWS", 150)  # so that Spark splits nodes too
    r = np.random.default_rng(3)
    base = r.standard_normal((150, 24))
    rows = [*base, *(base[:60] + 0.12 * r.standard_normal((60, 24))), *(base[0] + 0.1 * r.standard_normal((90, 24))), base[5], 2 * base[5]]
    x = np.array(rows, np.float32).astype(float)
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [1.0, None], [3.0, 4.0]]
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate([*x.tolist(), *odd])], "vec_id long, embedding array<float>")
    got = embedding_forest.near_duplicates(vectors).orderBy("vec_id").toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    assert got["n_links"].sum() >= 0.99 * (near.sum() - len(x)) and (got["n_links"][:len(x)] <= near.sum(1) - 1).all()
    assert (got["n_links"][len(x):] == 0).all() and (got["kept"] == (got["vec_id"] == got["component_id"])).all()


def test_licences_by_dice(spark):
    texts = ["Intro.\nReleased under the MIT License.", "licensed under the APACHE license version 2.0 ok", "We license nothing here", None, "",
             prose(1, 5000) + " This work is licensed under the GNU General Public License, version 3. " + prose(2, 10)]
    got = {(r["doc_id"], r["license"]) for r in license_scan.scan_licenses(documents(spark, texts)).collect()}
    assert got == {(0, "MIT"), (1, "Apache-2.0"), (5, "GPL-3.0")}


def test_licence_variants_are_told_apart(spark):
    cc = "This work is licensed under a Creative Commons Attribution{} License."
    bsd = license_scan._BSD_TERMS
    cases = [(cc.format("-NonCommercial 4.0 International"), "CC-BY-NC-4.0"), (cc.format("-ShareAlike 4.0 International"), "CC-BY-SA-4.0"), (cc.format(" 4.0 International"), "CC-BY-4.0"),
             (cc.format("-Non-Commercial-Share Alike 3.0 Unported"), "CC-BY-NC-SA-3.0"), ("Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-ND-4.0"),
             ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"), ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
             ("This work is now licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"), (bsd + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS", "BSD-2-Clause"),
             (bsd + "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software", "BSD-3-Clause"),
             ("Licensed under the ISC License.", "ISC"), ("Licensed under CC0 1.0.", "CC0-1.0")]
    texts = [f"{prose(i, 30)} {t} {prose(i, 9)}" for i, (t, _) in enumerate(cases)] + [cases[0][0] + " " + prose(1, 40) + " " + cases[2][0] + " All rights reserved."]
    got = sorted((r["doc_id"], r["license"]) for r in license_scan.scan_licenses(documents(spark, texts)).collect())
    n = len(cases)
    assert got == [*((i, name) for i, (_, name) in enumerate(cases)), (n, "CC-BY-4.0"), (n, "CC-BY-NC-4.0"), (n, "all-rights-reserved")]
    assert {name for name, _ in license_scan.NOTICES} == {r["license"] for r in license_scan.scan_licenses(documents(spark, [t for _, t in license_scan.NOTICES])).collect()}


def test_captures_meet_the_list_of_their_day(spark):
    entries = spark.createDataFrame([("bad.example", True, "2025-01-05"), ("bad.example", False, "2025-01-10"), ("bad.example", True, "2025-01-20"), ("bad.example", True, "2025-01-20"),
                                     ("sub.bad.example", True, "2025-01-08"), (None, True, "2025-01-01")], "domain string, listed boolean, changed_at string")
    urls = [("https://www.BAD.example:443/x", "2025-01-04"), ("https://www.bad.example/x", "2025-01-05"), ("http://u@bad.example", "2025-01-10"), ("http://bad.example?q", "2025-02-01"),
            ("http://sub.bad.example/", "2025-01-09"), ("http://notbad.example/", "2025-01-09"), (None, "2025-01-09"), ("http://bad.example/", None), ("junk", "2025-01-09")]
    captures = spark.createDataFrame([(i, *u) for i, u in enumerate(urls)], "page_id long, url string, fetched_at string")
    got = url_filter.filter_captures(captures, entries).orderBy("page_id").collect()
    assert [r["domain"] for r in got] == [None, "bad.example", None, "bad.example", "sub.bad.example", None, None, None, None]
    assert [r["blocked"] for r in got] == [r["domain"] is not None for r in got]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """Personal data by the plain patterns: (start, kind, end)."""
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return sorted((m.start(), k, m.end()) for k, (pattern, ok) in enumerate(rules) for m in re.finditer(pattern, text) if ok(m[0]))


def test_personal_data_spans_and_redaction(spark):
    # Made-up addresses and numbers.
    texts = [None, "", "mail a.b@c.example.com, or x@y@z.example a@b.c@d.e @no.pe q@r", "10.0.0.1 1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.4", "4111 1111 1111 1111 and 4111-1111-1111-1112",
             "+1 (415) 555-0100 +12 +123456789 é+44 20 7946 0000", "9" * 6000, "a" * 3000 + "@", prose(1, 2000)]
    docs = documents(spark, texts)
    spans = personal_data.find_spans(docs)
    for r in personal_data.summarize(docs, spans).collect():
        own = plain_spans(texts[r["doc_id"]] or "")
        joined = ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in own)
        assert r["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert [r[f"n_{k}"] for k in personal_data.KINDS] == [sum(x[1] == i for x in own) for i in range(4)]
    clean = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, spans).collect()}
    assert clean[0] is None and clean[8] == texts[8] and clean[4].startswith("<card> and") and "@c." not in clean[2]


def test_every_labelled_span_is_learnt_from(spark, monkeypatch):
    spans = spark.range(25_000).selectExpr(
        "id as doc_id", "0L as text_hash", "'phone' as kind", "0 as start", "9 as stop", "false as strict",
        "if(id = 0, null, cast(id % 2 as double)) as label", "transform(sequence(1, 15), i -> cast(id % 2 * i as double)) as features")
    learnt, fit = [], personal_data.GBTClassifier.fit
    monkeypatch.setattr(personal_data.GBTClassifier, "fit", lambda self, rows: learnt.append(rows.filter("not made").groupBy().sum("n").first()[0]) or fit(self, rows))
    personal_data._judge(spans, 0.95)
    assert len(learnt) == 1 and 0.72 < learnt[0] / 24_999 < 0.78  # all but the held-out quarter


def test_looser_personal_data_is_redacted_whatever_the_corpus_holds(spark):
    # Made-up addresses and numbers.
    loose = ["write to jo (at) mail (dot) com. Then wait", "or ann.b[at]post[dot]example now", "ring 1 (415) 555-0100 today", "host 10[.]20[.]30[.]144 is up", "paid by 4111.1111.1111.1111 then"]
    other = ["on 2024-01-05 we met", "order 14155550100 came", "sold 1,234,567,890 units", "eggs @ 3.50 each", "see 300.400.500.600 there", "from 1990-1995 on"]
    common = [f"{prose(i, 12)} a{i}@mail{i}.example.com {prose(i, 9)} +1 (415) 555-{1000 + i} {prose(i, 5)}" for i in range(300)]
    for more in ([], common):
        docs = documents(spark, loose + other + more)
        clean = [r["text"] for r in personal_data.redact(docs, personal_data.find_spans(docs)).orderBy("doc_id").collect()]
        assert clean[:5] == ["write to <email>. Then wait", "or <email> now", "ring <phone> today", "host <ip> is up", "paid by <card> then"]
        assert clean[5:11] == other


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    item = " ".join(f"question{k}" for k in range(20))
    texts = [prose(i, 80) for i in range(30)] + [prose(3, 80), prose(50, 60) + " " + item, "12345", "write to jo@mail.example " + prose(60, 70)]
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert kept == {*range(30), 33}
