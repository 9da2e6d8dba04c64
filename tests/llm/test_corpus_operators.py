"""Corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmark.llm import (chat_format, language_id, main_text, mixing, near_duplicates, neighbour_graph, page_labels,
                           pieces, pseudonyms, quality_rules, toxicity)
from shelfmark.llm.feistel import Permuter

DOCS = "doc_id long, text string, lang string, source string, n_chars long, failed string"


def documents(spark, texts, langs=None):
    """``failed`` is an extra column whose name clashes with one the operators use."""
    rows = [(i, t, (langs or {}).get(i), f"s{i % 3}" if i % 5 else None, len(t or ""), "mine") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(rng, count, syllables="ka lo mi re su ta no vi"):
    return " ".join("".join(rng.choices(syllables.split(), k=3)) for _ in range(count))


def test_chat_reads_back_exactly(spark):
    # Made-up turns full of the template's own marks.
    nasty = ["", None, "### user\nhi\n</turn>\n", r"\### x", r"\\</turn>", "\n</turn>\n", "end\\", "é🎉 ### "]
    rows = [(c, t, role, nasty[(c + t) % len(nasty)]) for c in range(8) for t, role in enumerate(["user", "assistant", "a\nb", None])]
    done = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in done.collect():
        said = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [(t.role, t.text) for t in r.source_turns] == said
    back = chat_format.read_back(done)
    assert back.count() == 8 and back.where("not identical").isEmpty()
    assert chat_format.read_back(chat_format.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).isEmpty()


def test_the_loss_digest_follows_the_loss_spans(spark):
    # Made-up turns; the answers hold the template's own marks and letters outside the basic plane.
    said = ["🎉 </turn>", r"\### x", ""]
    rows = [(1, 2 * i + k, role, text) for i, text in enumerate(said) for k, role in enumerate(["user", "assistant"])]
    done = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    whole = chat_format.read_back(done).first()
    assert whole.loss_sha256 == hashlib.sha256("".join(said).encode()).hexdigest()
    first = chat_format.read_back(done.withColumn("loss_spans", F.slice("loss_spans", 1, 1))).first()
    assert first.loss_sha256 == hashlib.sha256(said[0].encode()).hexdigest() and first.identical


def test_quality_measurements_and_clashing_columns(spark):
    phrase = "a b c d e f g h"
    docs = documents(spark, [None, "", f"{phrase} {phrase} x", "one\none\n\n two#"])
    got = {r.doc_id: r for r in quality_rules.build_ledger(docs).collect()}
    assert [got[i].n_words for i in range(4)] == [0, 0, 17, 3]
    assert got[2].n_repeat_words == 16 and got[3].n_dup_lines == 1 and got[3].n_symbols == 1
    good = documents(spark, [words(random.Random(1), 50), "x", None])
    assert [(r.doc_id, r.failed) for r in quality_rules.apply_policy(good).collect()] == [(0, "mine")]
    totals = {r.rule: r.failing for r in quality_rules.ablations(quality_rules.build_ledger(good)).collect()}
    assert totals["too_few_words"] == 2


def test_the_policy_mask_decides_which_documents_stay(spark, monkeypatch):
    docs = documents(spark, ["x", None])
    assert quality_rules.apply_policy(docs).isEmpty()
    monkeypatch.setattr(quality_rules, "policy_mask", lambda policy: 0)
    assert quality_rules.apply_policy(docs).count() == 2


def jaccard_groups(texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        k = min(5, len(w))
        sets.append({tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "one two", "One TWO", "x"]
    for _ in range(12):
        base = words(rng, rng.choice((30, 120, 400))).split()
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 25)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.find_groups(documents(spark, texts)).collect()}
    assert got == jaccard_groups(texts)
    assert near_duplicates.find_groups(documents(spark, ["a"]).limit(0)).isEmpty()


def test_a_family_of_copies_around_the_threshold_equals_brute_force(spark):
    rng = random.Random(11)
    base = words(rng, 150).split()
    texts = []
    for i in range(90):
        copy = list(base)
        for _ in range(rng.randint(1, 9)):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(40)}"
        texts.append(" ".join(copy[:150 - i % 7]))
    docs = documents(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.find_groups(docs.unionByName(docs.where("doc_id < 9"))).collect()}
    want = jaccard_groups(texts)
    assert got == want and 10 < len({g for _, g in want.values()}) < 80


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data with valid check digits.
    text = "card 4111111111111111, mail ann.lee7@mail.example.com, ip 10.20.30.40, on 2024-02-29, call +1 (212) 555-0143, password=abc123def"
    docs = documents(spark, [text, text + " again", None, "4111111111111112 and 31/02/2024 stay"])
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise_documents(docs, b"key").collect()}
    assert rows[0].n_pseudonyms == 6 and rows[1].text == rows[0].text + " again" and rows[2].text is None
    assert rows[3].text == "4111111111111112 and 31/02/2024 stay"
    assert not any(x in rows[0].text for x in ("4111111111111111", "ann.lee7", "10.20.30.40", "2024-02-29", "555-0143", "abc123def"))
    card = rows[0].text.split()[1].strip(",")
    assert pseudonyms.luhn_digit(card[:-1]) == int(card[-1])
    assert sorted(Permuter(b"k").number(i, 1000, "x") for i in range(1000)) == list(range(1000))


def test_phone_numbers_of_any_area_code_change():
    # Made-up numbers; area codes from 2 stay valid, the others stay among themselves.
    for area in ("017", "117", "212", "917"):
        text, found = pseudonyms.pseudonymise(f"call +1 ({area}) 555-7713", Permuter(b"key"))
        assert found == 1 and "555-7713" not in text and (text[9] in "01") == (area[0] in "01")


def test_card_numbers_next_to_other_digits_change():
    # Made-up numbers around a card number made up for tests.
    card, p = "4111 1111 1111 1111", Permuter(b"key")
    new, found = pseudonyms.pseudonymise(card, p)
    assert found == 1 and new != card
    for text in ("{} 12/26", "{} 123", "12 {}", "123 456 {} 2026", "ID12 {}", "{} 12 {}", "7 {} 99 1234567"):
        assert pseudonyms.pseudonymise(text.format(card, card), p)[0] == text.format(new, new)
    for other in ("2024-02-29", "212 555 0143", "123-45-6789"):
        changed, _ = pseudonyms.pseudonymise(other, p)
        assert pseudonyms.pseudonymise(f"{card} {other}", p) == (f"{new} {changed}", 2)
    numbers = " ".join(map(str, range(10, 60)))
    assert pseudonyms.pseudonymise(numbers, p) == (numbers, 0)


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.Vocabulary.load(pieces.default_model_path())


def test_pieces_equal_the_library_and_decode(spark, vocabulary):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model_path())
    texts = ["", None, "  a  b ", "aaaa" * 90, "日本語🎉 x", "Tab\tand\nline", words(random.Random(2), 300), " "]
    docs = documents(spark, texts)
    encoded = pieces.encode_documents(docs, vocabulary)
    for r in encoded.collect():
        assert r.token_ids == library.encode(texts[r.doc_id] or "") and r.restored
    assert {r.doc_id: r.text for r in pieces.decode_documents(encoded, vocabulary).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    sounds = {"aa": "ka lo mi re su ta", "bb": "sch ein ung ver ich ach"}
    texts = [words(rng, 30, sounds["aa" if i % 2 else "bb"]) for i in range(60)] + [None, "12 34"]
    docs = documents(spark, texts, {i: "aa" if i % 2 else "bb" for i in range(60)})
    model = language_id.train(docs.where("doc_id < 40"))
    got = {r.doc_id: r for r in language_id.identify(docs, model).collect()}
    assert all(got[i].lang_pred == ("aa" if i % 2 else "bb") for i in range(40, 60))
    assert got[60].lang_pred == got[61].lang_pred == "und"
    # The first 300 letters are known in neither language.
    assert model.predict("q" * 300 + "schein" * 90)[0] == "bb" and model.predict("q" * 300 + "kalomi" * 90)[0] == "aa"


def test_toxicity_of_held_out_texts_and_disguises(spark):
    rng = random.Random(5)
    texts = [words(rng, 40) + (f" {rng.choice(('grumblox', 'snarfle'))} " if i % 4 == 0 else " ") + words(rng, 20) for i in range(240)]
    docs = documents(spark, texts).withColumn("toxic", (F.col("doc_id") % 4 == 0).cast("int"))
    model = toxicity.train(docs.where("doc_id < 160"))
    got = {r.doc_id: r.predicted for r in toxicity.score_documents(docs, model).collect()}
    assert all(got[i] == int(i % 4 == 0) for i in range(160, 240))
    assert min(model.scores(["g r u m b l o x", "grum-blox"])) > 0.5 > max(model.scores([None, "", "kalomi"]))


def test_main_text_of_unseen_layouts():
    model = main_text.default_model()
    right = total = 0
    for page in page_labels.example_pages(150, seed=77):
        found = model.decode(main_text.blocks(page.html))
        right += sum(a == b for a, b in zip(found, page.labels))
        total += len(page.labels)
    assert right / total > 0.98
    page = "<nav><a href=x>Home</a></nav><article><p>Tom &amp;\n Ann ate.<p>Then slept.</article><script>x</script><footer>&copy; Me</footer>"
    assert model.extract(page) == "Tom & Ann ate.\nThen slept." and model.extract(None) == model.extract("") == ""


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    v = rng.standard_normal((300, 16)).astype(float)
    v[5:15] = v[4]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16)]
    got = neighbour_graph.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    found = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = (unit @ unit.T).round(12)
    np.fill_diagonal(near, -2)
    want = {q: np.lexsort((np.arange(300), -near[q]))[:5].tolist() for q in range(0, 300, 50)}
    assert found.keys() == want.keys()
    assert sum(len(set(found[q]) & set(want[q])) for q in want) >= 0.9 * 30


def shares_of(plan, dimension):
    rows = plan.groupBy(dimension).agg(F.sum(F.col("tokens") * F.col("weight")).alias("has")).collect()
    total = sum(r.has for r in rows)
    return {r[dimension]: r.has / total for r in rows}


def test_the_sample_meets_named_targets(spark):
    rng = random.Random(9)
    rows = [(i, "word " * rng.randrange(50, 150), rng.choice(["en", "en", "en", "de", "fr"]), f"s{rng.randrange(3)}", 0, None)
            for i in range(6000)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("topic", F.when(F.col("doc_id") % 4 == 0, "sport").otherwise("news"))
    wanted = {"lang": {"de": 0.5, "fr": 0.1}, "topic": {"sport": 0.6}}
    plan = mixing.mixing_plan(docs, targets=wanted)
    lang, topic = shares_of(plan, "lang"), shares_of(plan, "topic")
    assert (lang["de"], lang["fr"], lang["en"], topic["sport"]) == pytest.approx((0.5, 0.1, 0.4, 0.6), rel=0.001)
    kept = mixing.sample_to_targets(docs, targets=wanted)
    assert kept.where("lang = 'de'").count() / kept.count() == pytest.approx(0.5, abs=0.03)
    assert kept.where("topic = 'sport'").count() / kept.count() == pytest.approx(0.6, abs=0.03)


def test_mixture_keeps_rows_whole(spark):
    docs = documents(spark, [words(random.Random(8), 30), None, ""] * 20)
    kept = mixing.sample_to_targets(docs)
    # Documents can be repeated; the distinct ones are rows of the input, and the tokens meet the budget.
    assert kept.columns == docs.columns and 0 < kept.distinct().count() <= 60
    assert kept.distinct().exceptAll(docs).isEmpty() and 15 <= kept.where("text != ''").count() <= 25
    assert mixing.sample_to_targets(docs.limit(0)).isEmpty()


def test_a_stray_document_leaves_the_sample_of_the_others(spark):
    rows = [(i, "word " * 200, "en", f"s{i % 2}", 1000, None) for i in range(2000)]
    stray = [(2000, "word", None, "s0", 4, None)]
    kept = mixing.sample_to_targets(spark.createDataFrame(rows + stray, DOCS))
    assert 1900 < kept.where("lang = 'en'").count() < 2100 and not kept.where("lang is null").isEmpty()
    half = mixing.sample_to_targets(spark.createDataFrame(rows, DOCS), budget=200_000)
    assert 900 < half.count() < 1100


def test_every_small_source_has_its_own_target(spark):
    rows = [(i, "word " * (1 + i % 500 % 90), "en" if i % 7 else "de", f"s{i % 500}", 0, None) for i in range(1500)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.mixing_plan(docs)
    got = {r.source: r.has / r.had for r in plan.groupBy("source").agg(
        F.sum(F.col("tokens") * F.col("weight")).alias("has"), F.sum("tokens").alias("had")).collect()}
    # Shares to the power 0.9: a source with a 90th of another's tokens gains 90 ** 0.1 against it.
    assert len(got) == 500 and got["s0"] / got["s89"] == pytest.approx(90 ** 0.1, rel=0.001)


def test_a_rare_language_is_learned_and_number_signs_are_no_letters(spark):
    rng = random.Random(12)
    texts = [words(rng, 12, "ka lo mi re su ta") for _ in range(4000)] + [words(rng, 12, "sch ein ung ver ich ach") for _ in range(6)]
    docs = documents(spark, texts, {i: "common" if i < 4000 else "rare" for i in range(4006)})
    model = language_id.train(docs, sample_rows=60, max_words=80, max_grams=200)
    assert model.predict("scheinung verichach")[0] == "rare" and model.predict("kalomi resuta")[0] == "common"
    assert model.predict("\u00bd \u00b2 \u2460") == ("und", 0.0) and model.predict("ka\u00b2")[0] == "common"


def test_a_long_word_is_learned_to_its_end(spark):
    # Texts without blanks: the languages differ only after 300 letters.
    docs = documents(spark, ["q" * 300 + ("schein" if i % 2 else "kalomi") * 50 for i in range(20)], {i: "ab"[i % 2] for i in range(20)})
    model = language_id.train(docs)
    assert model.predict("scheinschein")[0] == "b" and model.predict("kalomikalomi")[0] == "a"


def test_an_insult_that_clean_texts_quote_is_learned(spark):
    rng = random.Random(13)
    texts = [words(rng, 30) + (" grumblox" if i % 10 == 0 or i % 25 == 1 else "") for i in range(1000)]
    docs = documents(spark, texts).withColumn("toxic", (F.col("doc_id") % 10 == 0).cast("int"))
    model = toxicity.train(docs)
    assert min(model.scores(texts[::10])) > 0.5 > max(model.scores([t for t in texts if "grumblox" not in t]))


def test_stray_quotes_and_broken_tags_lose_no_text():
    def said(page):
        return [b.text for b in main_text.blocks(page)]

    assert said('<p class="x"">Hello friend.<p>Next.') == ["Hello friend.", "Next."]
    assert said("<p data-note=it's>One.<p>Two's.<p title='a>b'>Three.") == ["One.", "Two's.", "Three."]
    assert said('<p title = "a > b">Four.</p><p') == ["Four."]
    assert said("<b " * 300_000) == [] and said("<p x=\"" * 100_001 + ">") == []


def test_pages_are_extracted_row_by_row(spark):
    pages = [(1, "u1", "<nav><a href=x>Home</a></nav><article><p>Tom ate bread and went home.<p>Then he slept.</article>", "mine"),
             (2, "u2", None, None), (2, "u2", "", "mine")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    got = main_text.extract_pages(frame, main_text.default_model()).collect()
    assert sorted((r.page_id, r.url, r.text, r.n_chars) for r in got) == [
        (1, "u1", "Tom ate bread and went home.\nThen he slept.", 43), (2, "u2", "", 0), (2, "u2", "", 0)]
    assert main_text.extract_pages(frame.limit(0), main_text.default_model()).isEmpty()


def test_pseudonyms_replace_a_clashing_column(spark):
    docs = documents(spark, ["mail ann.lee7@mail.example.com"]).withColumn("n_pseudonyms", F.lit("mine"))
    assert pseudonyms.pseudonymise_documents(docs, b"key").select("n_pseudonyms").first()[0] == 1
