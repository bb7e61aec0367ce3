"""The text-corpus operators against brute force, a reference encoder or exact round trips.

Texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.llm import (archives, edits, fingerprints, html_blocks, language, mixing, neighbours, pieces, pii, quality,
                           similar_text, site_text, warc)

DOCS = "doc_id long, text string, source string, id string"


def shingles(text: str | None, words: int) -> frozenset:
    w = "".join(c.lower() if c < "\x80" else c for c in text or "").replace("\n", " ").split()
    return frozenset(tuple(w[k:k + words]) for k in range(len(w) - words + 1)) or frozenset([tuple(w)] if w else [])


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefghij") + str(rng.randrange(40)) for _ in range(80)) for _ in range(6)]
    texts = [None, "", " \n", "One", "one", "two words"]
    for text in base:
        for _ in range(12):
            words = text.split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = "new" + str(rng.randrange(999))
            texts.append(" ".join(words[:len(words) - rng.randrange(6)]))
    rows = [(k, text, "s", "clash") for k, text in enumerate(texts)]
    got = {r[0]: (r[1], r[2]) for r in similar_text.similar_groups(
        spark.createDataFrame(rows, DOCS).repartition(3), words=3, percent=80).collect()}
    sets = [shingles(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if x and 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    assert got == {k: (len(s), group[k]) for k, s in enumerate(sets)}
    assert similar_text.similar_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_copies_among_heavier_edits_group_as_all_pairs_do(spark):
    """One text with many light edits, and as many that are each a little too far from most others."""
    rng = random.Random(11)
    original = [f"w{k}" for k in range(120)]
    texts = []
    for k in range(160):
        text = original[:]
        for _ in range(rng.choice([0, 1, 1, 2]) if k % 2 else rng.choice([2, 3, 4, 5])):
            at = rng.randrange(len(text))
            # Edits recur, so that heavy edits may link to each other and not to the original.
            text[at:at + 1] = rng.choice([[f"e{at % 7}"], [], [f"n{k}", "x"]])
        texts.append(" ".join(text[:120 - rng.choice([0, 0, 6])]))
    got = {r[0]: r[2] for r in similar_text.similar_groups(
        spark.createDataFrame([(k, t, "s", "x") for k, t in enumerate(texts)], DOCS), words=3, percent=90).collect()}
    sets = [shingles(t, 3) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(sets):
            for b, y in enumerate(sets[:a]):
                if group[a] != group[b] and 100 * len(x & y) >= 90 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    assert got == dict(enumerate(group)) and 5 < len(set(group)) < 120


@pytest.mark.parametrize("percent", [70, 90])
def test_links_by_edits_join_what_any_two_sets_join(spark, percent):
    rng = random.Random(percent)
    sets = {0: set(range(100))}
    for k in range(1, 90):
        drawn = rng.sample(range(100), rng.randrange(25))
        added = {1000 + e % 9 for e in drawn[1::2]} | {2000 + k * 10 + j for j in range(rng.randrange(5))}
        sets[k] = (sets[0] - set(drawn[::2])) | added
    members = spark.createDataFrame([(k, 0, k) for k in sets], "node long, home long, group long")
    full = spark.createDataFrame([(k, sorted(s)) for k, s in sets.items()], "node long, shingles array<long>")

    def groups(links):
        of = {k: k for k in sets}
        for _ in sets:
            for a, b in links:
                of[a] = of[b] = min(of[a], of[b])
        return of

    linked = {(a, b) for a in sets for b in sets if a < b
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])}
    found = {(min(r), max(r)) for r in edits.edit_links(members, full, percent).collect()}
    assert found <= linked and groups(found) == groups(linked)


def test_pieces_are_never_slivers_and_sections_end_in_a_row(spark):
    line = "word " * 12 + "ending"                               # a piece ends at the line's last word
    rows = [(1, "x" * 500), (2, line), (3, line + " a")]
    df = spark.createDataFrame(rows, "k long, text string").select("k", fingerprints.leaves(fingerprints.fingerprint(F.col("text"))).alias("l"))
    assert {r.k: len(r.l) for r in df.collect()} == {1: 6, 2: 1, 3: 1}


def test_text_without_letters_has_no_language(spark):
    model = language.LanguageModel({"en": {"a": 1}}, {"en": {"a": 1}})
    df = spark.createDataFrame([(1, "² ½ ① 3 _"), (2, "x²"), (3, None)], "k long, text string")
    assert {r.k: r.lang_pred for r in language.identify(df, model, ["k"]).collect()} == {1: "und", 2: "en", 3: "und"}


def test_edits_wrap_around_and_equal_texts_have_equal_roots(spark):
    rows = [(1, "alpha beta\ngamma", "s", "x"), (2, None, "s", "x"), (3, "alpha beta\ngamma", "s", "x"), (9, "é", "s", "x")]
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[1].fingerprint == got[3].fingerprint != got[9].fingerprint
    assert got[1].edited_sha256 == hashlib.sha256("alpha beta\né".encode()).hexdigest()
    assert got[2].n_chars == 0 and got[2].near_edited == 1.0
    assert fingerprints.compare_with_edits(spark.createDataFrame([], DOCS)).count() == 0


def test_changed_paragraph_is_located(spark):
    df = spark.createDataFrame([("a\nb\nc", "a\nX\nc")], "a string, b string")
    row = df.select(fingerprints.changed_paragraphs(
        fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))).alias("at")).first()
    assert row["at"] == [1]


def test_language_of_held_out_words(spark):
    rows = [("the house and the garden", "en"), ("das haus und der garten", "de"), (None, "en"), ("x", None)] * 3
    model = language.train(spark.createDataFrame(rows, "text string, lang string"))
    docs = spark.createDataFrame([(1, "the gardens", "s", "x"), (2, "gartenhaus", "s", "x"), (3, "12 ..", "s", "x"),
                                  (4, None, "s", "x")], DOCS)
    got = {r.doc_id: r for r in language.identify(docs, model, ["doc_id"]).collect()}
    assert [got[k].lang_pred for k in (1, 2, 3, 4)] == ["en", "de", "und", "und"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_long_words_are_judged_whole():
    counts = {"aa": {"a": 9}, "bb": {"b": 9}}
    scores = language.LanguageModel(counts, counts).unseen("a" * 100 + "b" * 300)
    assert scores[1] > scores[0]


def test_rare_language_keeps_its_model(spark):
    rng = random.Random(2)
    common = [(" ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(40)), "aa") for _ in range(900)]
    rare = [("ωμέγα θάλασσα ουρανός", "el"), ("ωμέγα ποτάμι", "el")]
    model = language.train(spark.createDataFrame(common + rare, "text string, lang string"), max_texts=20, max_words=50)
    assert model.languages == ["aa", "el"]
    assert {"ωμέγα", "θάλασσα", "ουρανός", "ποτάμι"} <= set(model.words) and len(model.words) < 120
    # Words beyond the vocabulary are still known by their n-grams.
    assert len([gram for gram in model.grams if len(gram) == 5]) > 500


def test_rules_separate_shouting_from_prose(spark):
    rng = random.Random(1)
    words = ["stone", "river", "under", "light", "morning", "paper", "window"]
    rows = [(f(" ".join(rng.choice(words) + str(rng.randrange(9)) for _ in range(30))), label)
            for f, label in ((str, 1), (str.upper, 0)) for _ in range(60)] + [("x", None)]
    model = quality.train(spark.createDataFrame(rows, "text string, quality int"))
    got = quality.score_quality(spark.createDataFrame(
        [(1, "a quiet river at night", "s", "x"), (2, "BUY NOW WHILE STOCKS LAST", "s", "x"), (3, None, "s", "x")], DOCS),
        model).collect()
    assert got[0].score > 0.7 > 0.3 > got[1].score and 0 <= got[2].score <= 1


def test_tree_paths_become_rules():
    tree = "If (feature 0 <= 1.5)\n If (feature 1 > 2.0)\n  Predict: 1.0\n Else (feature 1 <= 2.0)\n  Predict: 0.0\n"
    assert quality.tree_rules(tree) == {((0, False, 1.5),), ((0, False, 1.5), (1, True, 2.0)), ((0, False, 1.5), (1, False, 2.0))}


def test_mix_keeps_every_document_and_the_repetition_limit(spark):
    rows = [(k, "w " * 10, "big" if k < 900 else None, "x") for k in range(1000)] + [(5000, None, "big", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixing.mix_sources(docs, max_repeats=2.0)
    assert got.select("doc_id").distinct().count() == 1001
    sizes = {r[0]: r[1] for r in got.groupBy("source").count().collect()}
    assert sizes["big"] == 901 and 190 <= sizes[None] <= 205


def test_neighbours_have_exact_scores_and_high_recall(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(600, 16)).astype(np.float32)
    x[50:90] = x[50]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    got: dict = {}
    for r in neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
                                           F.col("vec_id") % 20 == 0, k=10).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    scores = x.astype(float) @ x.astype(float).T
    found = 0
    for q in range(0, 600, 20):
        best = sorted((-s, k) for k, s in enumerate(scores[q]) if k != q)[:10]
        assert all(abs(scores[q][v] - s) < 1e-9 for v, s in got[q].values())
        found += len({k for _, k in best} & {v for v, _ in got[q].values()})
    assert found >= 0.9 * 300 and [got[60][k][0] for k in range(1, 4)] == [50, 51, 52]


def test_queries_meet_a_smaller_share_of_a_larger_index(monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET", 16)
    rng = np.random.default_rng(3)
    signs = neighbours.rotations(32, 8 * 3, 0).reshape(8, 3, 3, 32)
    shares = []
    for groups in (100, 800, 6400):
        centres = rng.normal(size=(groups, 32))
        x = np.repeat(centres, 5, axis=0) + 0.3 * rng.normal(size=(groups * 5, 32))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        asked = x[:500:5]
        nearest = [x[k + 1:k + 5] for k in range(0, 500, 5)]
        widths, probes, share = neighbours.choose_probes(asked, nearest, x, signs, len(x), 0.95)
        met = np.zeros((100, 4), bool)
        for table in signs:
            probed = neighbours.nearest_buckets(asked, table, widths, probes)
            held = neighbours.nearest_buckets(np.concatenate(nearest), table, widths, 1).reshape(100, 4)
            met |= (probed[:, None, :] == held[:, :, None]).any(axis=2)
        assert met.mean() >= 0.95
        shares.append(share)
    assert shares[1] < 0.7 * shares[0] and shares[2] < 0.7 * shares[1]


def test_tasks_hold_bounded_parts_of_a_bucket(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 100)
    monkeypatch.setattr(neighbours, "PART", 200)
    entries, queries = (spark.range(n).select(F.col("id").alias("key"), F.lit(7).alias("bucket")) for n in (1000, 3000))
    left, right = neighbours._dealt(entries, queries)
    for side, most in ((left, 150), (right, 300)):
        assert max(r["count"] for r in side.groupBy("bucket", "block", "part").count().collect()) <= most
    met = left.withColumnRenamed("key", "entry").join(right, ["bucket", "block", "part"])
    assert met.count() == met.select("entry", "key").distinct().count() == 3_000_000


def test_adverts_with_a_new_text_on_each_page_go(spark):
    # Made-up pages: every advert is new, and the story's own element is named like a part to leave out.
    story = [[f"Story {k} part {part} " + "word " * (k * part % 97) for part in range(2 + k % 7)] for k in range(100)]
    rows = [(k, f"https://h.example/{k}", f"<body><div class='ad-box'><p>Buy thing {k} for {k * 7} today</p></div>"
             "<div class='banner-story'>" + "".join(f"<p>{p}</p>" for p in story[k]) + "</div>") for k in range(100)]
    got = site_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {k: "\n\n".join(p.strip() for p in story[k]) for k in range(100)}


def test_only_the_article_is_left(spark):
    page = ("<html><head><title>t</title></head><body><nav>Home</nav><div class='cookie-notice'>ok?</div><article>"
            "<h1>A &amp; B</h1><p>one\n two<br>three<p>{}</article><section id=comments><p>me too</section>"
            "<script>'</p>'</script><footer>f</footer>")
    rows = [(k, f"https://h.example/{k}", page.format(k), "x") for k in range(3)] + [(7, None, None, "x")]
    got = {r.page_id: r.text for r in site_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert got == {**{k: f"A & B\n\none two three\n\n{k}" for k in range(3)}, 7: ""}


def test_articles_of_copied_pages_stay(spark):
    page = "<html><body><div class=top><p>Home</div><div class=story>{}</div></body></html>"
    story = ["".join(f"<p>part {k} of story {n}" for k in range(20)) for n in range(4)]
    # One site holds a single page twice, the other mostly copies of one page.
    rows = [(k, "https://twice.example/", page.format(story[0])) for k in range(2)]
    rows += [(k, f"https://many.example/{k}", page.format(story[max(1, k - 46)])) for k in range(10, 50)]
    got = {r.page_id: r.text for r in site_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all("part 0 of story" in text and "part 19 of story" in text for text in got.values()) and len(got) == 42


def test_names_alone_remove_no_article(spark):
    page = ("<html><body class='has-sidebar'><div class='with-menu'><div class=menu>Home</div>"
            "<article class='category-social'><p>story {0}</article></div>"
            "<div class='social-history'><p>essay {0}</div><div class=comments><article class=comment>me {0}</article></div>")
    rows = [(k, f"https://h.example/{k}", page.format(f"n{k}")) for k in range(60)]
    got = {r.page_id: r.text.split() for r in site_text.extract_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: ["story", f"n{k}", "essay", f"n{k}"] for k in range(60)}


def test_unclosed_markup_ends(spark):
    assert [t for _, t in html_blocks.blocks("<p>a<b>b<p>c <!-- never closed")] == ["ab", "c"]


def test_archives_round_trip_and_filters(spark, scratch):
    long = "é" * 60
    rows = [(3, "u", long), (1, "u", long), (2, "v", "short"), (4, "v", "short"), (5, None, None)]
    folder = os.path.join(scratch, "a")
    archives.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), folder)
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
           for r in archives.read_pages(spark, folder).collect()}
    digest = hashlib.sha256(long.encode()).hexdigest()
    assert got[1] == (120, digest, "response", None) and got[3] == (120, digest, "revisit", 1)
    assert got[4][2:] == ("response", None) and got[5][0] == 0 and len(got) == 5
    warc.register(spark)
    assert spark.read.format("warc").load(folder).where("record_type = 'revisit'").select("record_id").count() == 1


@pytest.fixture(scope="module")
def model() -> bytes:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return pieces.model_bytes()


def test_pieces_equal_the_reference_encoder_and_decode_exactly(spark, model):
    import sentencepiece
    texts = ["", "a  b\n c", "  x ", "ﬁ ½ q\r\n\t ÀÁ", "日本語 😀😀 ok", "aaaaaaaaaaaa   bbbb", "\n\n", "so... it's 3,000%!", None]
    docs = spark.createDataFrame([(k, t, "s", "x") for k, t in enumerate(texts)], DOCS)
    encoded = pieces.encode_documents(docs, model, ["doc_id"])
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {k: reference.encode(t or "") for k, t in enumerate(texts)}
    decoded = pieces.decode_documents(encoded, model, ["doc_id"]).collect()
    assert {r.doc_id: r.text for r in decoded} == {k: t or "" for k, t in enumerate(texts)}


def test_unigram_paths_have_the_highest_score():
    from sentencepiece import sentencepiece_model_pb2 as pb, SentencePieceProcessor
    proto = pb.ModelProto()
    proto.trainer_spec.model_type = pb.TrainerSpec.UNIGRAM
    proto.normalizer_spec.remove_extra_whitespaces = False
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), ("▁", -3, 1), ("a", -2, 1), ("b", -2.1, 1),
                               ("ab", -3, 1), ("▁a", -2.5, 1), ("ba", -3.2, 1), ("bab", -3.9, 1)]:
        proto.pieces.add(piece=piece, score=score, type=kind)
    data = proto.SerializeToString()
    encoder, reference = pieces.Encoder(pieces.PieceModel(data)), SentencePieceProcessor(model_proto=data)
    texts = ["abab", "babab a", "bbb aab", "axxb", "a"]
    assert [x.tolist() for x in encoder.encode(texts)] == reference.encode(texts)


def test_repeated_number_is_found_without_its_prefix():
    text = "call +1 555 010 7788 x or write to me@mail.example, ip 10.0.0.256 and 010.1.2.3"
    assert pii.described(pii.base_spans(text)) == "email:35:50,ip:70:79,phone:5:20"


def test_masking_keeps_columns_and_nulls(spark):
    docs = spark.createDataFrame([(1, "to a@b.example now", "s", "x"), (2, None, "s", "x"), (3, "clean", "s", "x")], DOCS)
    got = {r.doc_id: r.text for r in pii.redact(docs, pii.train(docs)).collect()}
    assert got == {1: "to <EMAIL> now", 2: None, 3: "clean"}


# Numbers are made up.  Some texts hold a number with its prefix twice, the others once without.
CALLS = [(k, f"call +1 555 01{k} 7788 or {'555' if k % 2 else '+1 555'} 01{k} 7788, order {k}12345678, 20 pens", "s", "x")
         for k in range(10, 70)]


def test_repeat_without_prefix_is_masked(spark):
    docs = spark.createDataFrame(CALLS, DOCS)
    got = {r.doc_id: r.text for r in pii.redact(docs, pii.train(docs)).collect()}
    assert got == {k: f"call <PHONE> or <PHONE>, order {k}12345678, 20 pens" for k, *_ in CALLS}


def test_distant_repeats_are_masked(spark):
    middle = "then 5550107788 or order 4412345678 for 555 pens. "
    docs = spark.createDataFrame([*CALLS, (99, "call +15550107788 now. " + middle * 30, "s", "x")], DOCS)
    got = {r.doc_id: r.text for r in pii.redact(docs, pii.train(docs)).collect()}
    assert got[99] == "call <PHONE> now. " + (middle.replace("5550107788", "<PHONE>") * 30).rstrip() + " "
