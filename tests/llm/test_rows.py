import os
import random

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from shopstream.llm import decontamination, page_text, personal_data, pieces, quality, repetition, toxicity
from shopstream.llm.queries import toxicity_scores

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD = ["", " ", "  two  blanks ", "▁mark", "日本語 テキスト\n\n\t x", "a" * 200, "<s> <0x41>", "é́ 😀😀", "x   \n   y", "don't -- stop ... 3.14", "\x00\x07"]


def test_pieces_equal_those_of_sentencepiece_and_decode_to_the_text(documents):
    model = pieces.read_model(MODEL)
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice("abcdeinrst  .,\nÉß好") for _ in range(200)) for _ in range(100)]
    encoded = pieces.encode_texts(documents(list(enumerate(texts)) + [(-1, None)]), model)
    found = {r["doc_id"]: r for r in pieces.decode_ids(encoded, model).collect()}
    wanted = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert [found[i]["ids"] for i in range(len(texts))] == wanted.encode(texts)
    assert [found[i]["decoded"] for i in range(len(texts))] == [t.replace("▁", " ") for t in texts]
    assert found[-1]["ids"] == [] and found[-1]["decoded"] == ""


def test_benchmark_passages_with_edits(spark, documents):
    passage = "The quick brown fox jumps over the lazy dog, while seven wizards quietly box up my jugs of liquor."
    edited = passage.upper().replace("BROWN", "BROWM").replace(", ", " -- ")
    rows = [(1, "Ä before. " + passage + " After."), (2, edited), (3, passage[:50] + " something else altogether here"), (4, None), (5, ""), (None, passage)]
    items = spark.createDataFrame([(7, passage), (8, None), (9, "short")], "item_id int, text string")
    found = {r["doc_id"]: r for r in decontamination.find_passages(documents(rows), items).collect()}
    assert set(found) == {1, 2, None}
    assert found[1]["edits"] == 0 and rows[0][1][found[1]["start"]:found[1]["end"]] == passage[:-1]
    assert found[2]["edits"] == 1
    assert decontamination.find_passages(documents(rows), items.limit(0)).collect() == []


def test_edited_benchmark_passages_at_both_ends_of_a_document(spark, documents):
    passage = "the quick brown fox jumps over the lazy dog while seven wizards quietly box up my jugs of liquor"
    copies = [passage[1:], passage[4:], passage.replace("quick ", ""), passage.replace("my ", ""), passage[:-3], passage.replace("fox", "foxes"), "a" + passage]
    texts = [t for copy in copies for t in (copy, copy + " and then some more words", "some words before " + copy)]
    found = {r["doc_id"]: r for r in decontamination.find_passages(
        documents(list(enumerate(texts))), spark.createDataFrame([(7, passage)], "item_id int, text string")).collect()}
    assert set(found) == set(range(len(texts)))
    for i, text in enumerate(texts):
        row = [*range(len(passage) + 1)]
        for letter in text[found[i]["start"]:found[i]["end"]]:
            row = [row[0] + 1, *_next(row, letter, passage, row[0] + 1)]
        assert row[-1] == found[i]["edits"] <= 6


def test_main_text_leaves_out_what_pages_say_is_no_article():
    page = """<html><head><title>t</title></head><body><header><h1>Site</h1></header><nav>menu</nav><div class="cookie-notice">We use</div>
    <article><header><h1>A &amp; B</h1></header><p>One<br>two <b>bo</b>ld <a href="x">li</a>nk<p>Three &lt;ok&gt;<ul><li>a<li>b</ul>
    <aside>side</aside><form>f<input></form><div id="comments"><article class="comment"><p>nice!</p></article></div></article><footer>f</footer>"""
    assert page_text.main_text(page_text.page_blocks(page), frozenset()) == "A & B\nOne two bold link\nThree <ok>\na\nb"


@pytest.mark.parametrize("page, want", [
    ('<article class="post" id="p1"><p>One</p><div class="content"><p>Two</p></div><div class="share">no</div></article>', "One\nTwo"),
    ('<body class="no-sidebar has-comments"><div class="text no-sidebar"><p>One</p></div><div class="sidebar">no</div></body>', "One"),
    ('<main class="with-sidebar" role="main"><article class="post tag-ads comments-open">One</article></main>', "One"),
    ('<article class="post">One<article class="comment even" id="comment-3">no</article><article class="ad-card">no</article></article>', "One"),
])
def test_articles_whose_elements_carry_classes(page, want):
    assert page_text.main_text(page_text.page_blocks(page), frozenset()) == want


def test_what_a_host_repeats_is_its_template(spark):
    page = "<div><div>Unmarked menu of the site</div><div>Story number {0} is told here and only here, {0} times</div></div>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(8)] + [(8, "http://b.example/", page.format(8)), (9, None, None), (10, "x", "")]
    found = {r["page_id"]: r["text"] for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found[3] == "Story number 3 is told here and only here, 3 times"
    assert found[8].startswith("Unmarked menu of the site\nStory")
    assert found[9] == found[10] == ""


def test_articles_shorter_than_the_menu_and_copied_pages(spark):
    menu = "<div>" + "Unmarked menu of the site with many entries. " * 9 + "</div>"
    copied = "The story that several addresses of the site tell in the same words. " * 3
    pages = [f"{menu}<div>Short story {i}</div>" for i in range(20)] + [f"{menu}<div>{copied}</div><div>{i} views</div>" for i in range(6)] + [menu]
    rows = [(i, "http://a.example/", p) for i, p in enumerate(pages)] + [(i, "http://b.example/", "<div>One and the same</div>") for i in range(50, 60)]
    found = {r["page_id"]: r["text"] for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert [found[i] for i in range(20)] == [f"Short story {i}" for i in range(20)]
    assert [found[20 + i] for i in range(6)] == [f"{copied.strip()}\n{i} views" for i in range(6)]
    assert found[26] == "" and {found[i] for i in range(50, 60)} == {"One and the same"}


def test_personal_data_by_exact_rules_and_trees(documents):
    # Addresses and numbers made up for the test.
    text = "Ü mail a.b@ex-1.example.com or x@y, call +1 (555) 010-2345, card 4111 1111 1111 1111 not 4111 1111 1111 1112, ip 10.0.0.256 10.0.0.25"
    found = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.exact_spans(text)]
    assert found == [("email", "a.b@ex-1.example.com"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-2345")]
    rows = [(i, f"word {i} call +1 (555) 010-{1000 + i} or version {i}.{i}.3.999 ok") for i in range(60)] + [(90, None), (91, "")]
    trees = personal_data.train_trees(documents(rows))
    spans = {r["doc_id"]: r["spans"] for r in personal_data.find_personal_data(documents(rows), trees).collect()}
    assert all(any(s["kind"] == 3 and s["base"] for s in spans[i]) for i in range(60)) and spans[90] == spans[91] == []
    assert personal_data.redact("to a@b.example now", [(0, 3, 14)]) == "to [email] now"


def test_frequent_formats_leave_room_for_rare_kinds(documents):
    rng = random.Random(5)
    digits = lambda *sizes: " ".join("".join(rng.choice("123456789") for _ in range(n)) for n in sizes)
    # Numbers made up for the test.
    rows = [f"order {digits(2, 3, 4 + i % 3)} done" for i in range(8000)]
    rows += [f"please call +{digits(a, b, c)} now" for a in (1, 2, 3) for b in (2, 3, 4) for c in (5, 6, 7) for _ in range(4)]
    docs = documents(list(enumerate(rows)))
    trees = personal_data.train_trees(docs)
    assert trees.trees and trees.thresholds[3] < float("inf")
    (found,) = personal_data.find_personal_data(documents([(1, "please call 44 207 94609 now")]), trees).collect()
    assert [(s["kind"], s["base"]) for s in found["spans"]] == [(3, False)]


def test_toxicity_chain_tells_unseen_texts_apart(spark, documents):
    rng = random.Random(3)
    plain = lambda: " ".join(rng.choice(["the", "tree", "grows", "over", "there", "and", "stone", "river"]) for _ in range(30))
    rows = [(plain() + (" snarkish" if i % 3 == 0 else "") + (" grubbling" if i % 3 == 1 else ""), int(i % 3 == 0), int(i % 3 < 2)) for i in range(300)]
    chain = toxicity.train_chain(spark.createDataFrame(rows, "text string, rude int, toxic int"), ["rude", "toxic"])
    found = toxicity.rate_toxicity(documents([(1, plain() + " snarkish."), (2, plain()), (3, "grubblings! " + plain()), (4, None), (5, "")]), chain)
    assert {r["doc_id"]: (r["p_rude"] > 0.5, r["toxic"]) for r in found.collect()} == {
        1: (True, True), 2: (False, False), 3: (False, True), 4: (False, False), 5: (False, False)}
    assert toxicity.train_chain(spark.createDataFrame([], "text string, toxic int"), ["toxic"]).weights[0].any() == False


def test_toxic_texts_fall_into_kinds_by_their_words(spark, documents):
    """Made-up words stand for abuse of two kinds."""
    rng = random.Random(6)
    plain = lambda: " ".join(rng.choice(["the", "tree", "grows", "over", "there", "and", "stone", "river"]) for _ in range(30))
    abuse = [["snarkish", "mulgent", "plovid"], ["grubbling", "tarnous", "weftish"]]
    said = lambda kind: plain() + " " + " ".join(rng.sample(abuse[kind], 2))
    rows = [(said(i % 4) if i % 4 < 2 else plain(), int(i % 4 < 2)) for i in range(400)] + [(None, 1), ("", 0), ("x", None)]
    chain = toxicity.train_chain(spark.createDataFrame(rows, "text string, toxic int"), ["toxic"], kinds=2)
    assert chain.categories == ("kind_1", "kind_2", "toxic")
    found = {r["doc_id"]: r for r in toxicity.rate_toxicity(documents([(i, said(i % 2)) for i in range(20)] + [(20, plain()), (21, None)]), chain).collect()}
    kinds = [(found[i]["p_kind_1"] > 0.5, found[i]["p_kind_2"] > 0.5) for i in range(22)]
    assert set(kinds[0:20:2]) | set(kinds[1:20:2]) == {(True, False), (False, True)} and len(set(kinds[0:20:2])) == 1
    assert kinds[20:] == [(False, False)] * 2
    assert [found[i]["toxic"] for i in range(22)] == [True] * 20 + [False] * 2
    assert toxicity.train_chain(spark.createDataFrame([], "text string, toxic int"), ["toxic"], kinds=2).categories == chain.categories


def test_toxicity_of_labelled_documents(spark, tables_dir):
    labels = {r["doc_id"]: r["toxic"] for r in spark.read.parquet(f"{tables_dir}/labels.parquet").collect() if r["toxic"] is not None}
    found = [(labels[r["doc_id"]], r["toxic"]) for r in toxicity_scores(spark, tables_dir).collect() if r["doc_id"] in labels]
    assert sum(bool(a) == b for a, b in found) >= 0.98 * len(found) > 0


def test_quality_of_held_out_documents(spark, documents):
    from pyspark.sql import functions as F
    rng = random.Random(4)
    good = lambda: " ".join("".join(rng.choice("aeiounrst") for _ in range(rng.randint(2, 9))) for _ in range(80)) + "."
    rows = [(i, good() if i % 2 else "BUY!! NOW!! $$$ " * 20) for i in range(400)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id bigint, quality int")
    found = quality.score_quality(documents(rows), labels, F.col("doc_id") % 5 < 2).collect()
    held = [r for r in found if r["held_out"] and r["doc_id"] < 400]
    assert len(found) == 402 and len(held) == 160
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in held) >= 155
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["score"] for r in quality.score_quality(documents(rows), labels.limit(0), F.lit(False)).collect()} == {0.5}


@pytest.mark.parametrize("text, want", [
    (None, (0, 0, 0, 0, 0, True)), ("", (0, 0, 0, 0, 0, True)), ("a b c d a b c\n\nx", (8, 8, 0, 0, 6, True)),
    ("é#\né#\n é#", (3, 6, 3, 1, 0, True)),
])
def test_repetition_counts(documents, text, want):
    (row,) = repetition.apply_repetition_rules(documents([(1, text)])).collect()
    assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == want


def test_repetition_verdicts(documents):
    words = [f"w{i}" for i in range(200)]
    rows = [(1, " ".join(words)), (2, " ".join(words + words[:90])), (3, "same line here\n" * 30)]
    assert {r["doc_id"]: r["kept"] for r in repetition.apply_repetition_rules(documents(rows)).collect()} == {1: True, 2: False, 3: False}


def test_alignment_against_a_full_edit_distance_table():
    rng = random.Random(6)
    letters = lambda text: decontamination.as_texts(pa.array([text], pa.large_string())).data
    for _ in range(60):
        passage = "".join(rng.choice("abc") for _ in range(20))
        text = "".join(rng.choice("abc") for _ in range(5)) + passage[:9] + rng.choice(["", "x", "xy"]) + passage[rng.choice([9, 10]):]
        row = [0] * (len(text) + 1)
        for i, a in enumerate(passage, 1):
            row = [i, *_next(row, a, text, i)]
        found = decontamination.align(letters(passage), letters(text), 4)
        assert found is not None and found[0] == min(row)


def _next(row, letter, text, i):
    out, left = [], i
    for j, b in enumerate(text, 1):
        left = min(row[j - 1] + (letter != b), row[j] + 1, left + 1)
        out.append(left)
    return out


@pytest.mark.parametrize("inner, want", [
    ('<h2 id="related-work">Related work</h2><p>One</p>', "Related work\nOne"),
    ('<h2 id="search">Search</h2><p class="share-price">Up</p>', "Search\nUp"),
    ('<section id="comments-on-kant"><p>Kant</p></section><section id="comments"><p>no</p></section>', "Kant"),
    ('<p>One two <span class="share">x</span> three <a class="social-links">y</a>four.</p><div class="share-buttons">no</div>', "One two three four."),
    ('<p>a <span class="ad">x</p><p>b <a id="menu">c</a></p>', "a\nb c"),
])
def test_names_within_an_article(inner, want):
    assert page_text.main_text(page_text.page_blocks(f"<article>{inner}</article>"), frozenset()) == want


def test_a_short_article_under_a_menu_of_part_of_the_host(spark):
    menu = "<div>" + "Unmarked menu of the section with many entries. " * 9 + "</div>"
    tell = lambda i: " ".join(f"word{i * k % 97}" for k in range(1, 30))
    rows = [(i, "http://a.example/", (menu if i % 3 == 0 else "") + f"<div>{'One line' if i % 3 == 0 else tell(i)} {i}</div>") for i in range(60)]
    found = {r["page_id"]: r["text"] for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert [found[i] for i in range(0, 60, 3)] == [f"One line {i}" for i in range(0, 60, 3)]


def test_announced_personal_data_is_found_beyond_the_exact_rules(documents):
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    # Numbers made up for the test.
    rows = [f"order {digits(3)} {digits(3 + i % 4)} {digits(4)} done" for i in range(400)]
    rows += [f"call {digits(3)}-{digits(2 + i % 3)}-{digits(3 + i % 2)} now" for i in range(400)]
    trees = personal_data.train_trees(documents(list(enumerate(rows))))
    (found,) = personal_data.find_personal_data(documents([(1, "please call 212-555-0199 or order 212 5550 1999")]), trees).collect()
    assert [(s["kind"], s["start"], s["end"], s["base"]) for s in found["spans"]] == [(3, 12, 24, False)]


def test_trees_and_thresholds_count_every_format(spark):
    rows = [([float(i % 4), float(i)], float(i % 3 == 0)) for i in range(30_000)] * 2
    formats = personal_data._formats(spark.createDataFrame(rows, "x array<double>, label double"))
    found = formats.groupBy("kind").agg(F.count("*").alias("n"), F.sum("right").alias("right"), F.sum("wrong").alias("wrong"),
                                        F.count_if("held_out").alias("held_out")).collect()
    assert sorted(map(tuple, found)) == [(kind, 7500, 5000, 10_000, 3750) for kind in range(4)]


def test_a_log_of_very_many_addresses():
    text = "\n".join(f"10.0.{i // 256 % 256}.{i % 256}\n555 0{i:06d}" for i in range(40_000))
    (found,) = personal_data.find_spans(pa.array([text]), personal_data.Trees([(1.0, 1.0)], (0.0,) * 4))
    assert len(found) == 80_000


def test_benchmark_passages_in_other_typography(spark, documents):
    passage = 'the "quick" brown fox jumps over the lazy dog - while seven wizards\' apprentices box up my jugs of liquor'
    words = passage.split(" ")
    copies = [" ".join(words), passage.replace(' "', " “").replace('" ', "” ").replace("'", "’").replace(" - ", " — "), "　".join(words)]
    found = decontamination.find_passages(documents(list(enumerate(copies))), spark.createDataFrame([(7, passage)], "item_id int, text string"))
    assert {(r["doc_id"], r["edits"]) for r in found.collect()} == {(0, 0), (1, 0), (2, 0)}


def test_benchmark_passages_in_several_blocks(spark, documents, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK", 150)
    passages = [" ".join(f"{w}{i}" for w in "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) for i in range(5)]
    items = spark.createDataFrame(list(enumerate(passages)), "item_id int, text string")
    found = decontamination.find_passages(documents([(i, f"so {p} it is") for i, p in enumerate(passages)] * 2), items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found if r["edits"] == 0) == sorted([(i, i) for i in range(5)] * 2)


def test_pieces_of_long_words_and_many_different_ones(documents):
    model = pieces.read_model(MODEL)
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choice("abcdefghij") for _ in range(n))
    texts = [" ".join(letters(12) for _ in range(60_000)), letters(3000) + " end", "", "é" * 100]
    found = {r["doc_id"]: r for r in pieces.encode_texts(documents(list(enumerate(texts))), model, check=True).collect()}
    assert [found[i]["ids"] for i in range(4)] == sentencepiece.SentencePieceProcessor(model_file=MODEL).encode(texts)
    assert all(r["same_text"] for r in found.values())
