import hashlib
import itertools
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from shopstream.llm import hot_keys, near_duplicates
from shopstream.llm.components import components
from shopstream.llm.line_duplicates import drop_recurring_lines, line_bitmaps
from shopstream.llm.near_duplicates import near_duplicate_classes
from shopstream.llm.queries import boilerplate_lines
from shopstream.llm.repeated_passages import repeated_passages, without_passages


def prose(seed, n):
    """Made-up words that no other seed repeats."""
    return [hashlib.md5(f"{seed}-{i}".encode()).hexdigest()[:7] for i in range(n)]


def classes(df):
    return sorted((r["doc_id"] is None, r["doc_id"] or 0, r["class_id"], r["is_first"]) for r in near_duplicate_classes(df).collect())


def test_near_copies_share_a_class_and_others_do_not(documents):
    base = prose(1, 300)
    edited = base[:150] + ["new"] + base[151:]
    half = base[:150] + prose(2, 150)
    rows = [(3, " ".join(base)), (7, " ".join(edited)), (1, " ".join(half)), (9, " ".join(base)), (4, "one two"), (5, "one two")]
    assert classes(documents(rows)) == [(False, 1, 1, True), (False, 3, 3, True), (False, 4, 4, True), (False, 5, 4, False),
                                        (False, 7, 3, False), (False, 9, 3, False)]


def test_rows_without_words_stand_alone_and_repeated_rows_stay(documents):
    rows = [(1, None), (2, ""), (3, " \n "), (4, "a b c"), (4, "a b c"), (None, "a b c")]
    assert classes(documents(rows)) == [(False, 1, 1, True), (False, 2, 2, True), (False, 3, 3, True), (False, 4, 4, True),
                                        (False, 4, 4, True), (True, 0, 4, False)]
    assert classes(documents([])) == []


def test_near_copies_without_ids_and_repeated_rows_keep_their_class(documents):
    base = prose(3, 200)
    edited = " ".join([*base[:100], "new", *base[101:]])
    rows = [(None, " ".join(base)), (None, " ".join(base)), (7, edited), (7, edited), (8, " ".join(base[:60]))]
    assert classes(documents(rows)) == [(False, 7, 7, True), (False, 7, 7, True), (False, 8, 8, True), (True, 0, 7, False), (True, 0, 7, False)]


def test_pairs_are_compared_once_by_texts_dealt_out_once(documents, monkeypatch):
    """Each two of three texts share a half, which makes them worth a comparison but not near duplicates."""
    compared, plans, compare = [], [], near_duplicates.similarities

    def watched(pairs, *settings):
        compared.extend(tuple(r) for r in pairs.select("a", "b").collect())
        plans.append(pairs._jdf.queryExecution().executedPlan().toString())
        return compare(pairs, *settings)
    monkeypatch.setattr(near_duplicates, "similarities", watched)
    x, y, z = (prose(part, 150) for part in "xyz")
    assert [c for _, _, c, _ in classes(documents([(1, " ".join(x + y)), (2, " ".join(y + z)), (3, " ".join(z + x))]))] == [1, 2, 3]
    assert len(compared) == len(set(compared)) == 3
    assert len(plans) == 2 and all("InMemoryTableScan" in plan for plan in plans)


def test_texts_too_long_or_short_for_all_others_with_a_shingle_are_left_out(spark):
    rare = [(1, 5, 10.0, 12.0), (2, 5, 100.0, 90.0), (3, 5, 9.0, 10.0), (3, 5, 9.0, 10.0), (4, 5, 10.0, 8.0), (1, 6, 10.0, 12.0), (1, 6, 10.0, 12.0)]
    found = near_duplicates.in_several(spark.createDataFrame(rare, "text_id long, shingle long, extent float, reach float"))
    assert sorted((r["shingle"], r["text_id"]) for r in found.collect()) == [(5, 1), (5, 3)]


def test_every_member_of_a_large_group_finds_it(documents):
    base, rng = prose(5, 400), random.Random(5)
    rows = []
    for i in range(120):
        words = list(base)
        for at in rng.sample(range(400), 3):
            words[at] = f"w{i}x{at}"
        rows.append((i, " ".join(words)))
    assert {c for _, _, c, _ in classes(documents(rows))} == {0}


def test_components_of_a_chain_a_star_and_a_loop(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(100, i) for i in range(101, 130)] + [(200, 200), (201, 202)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert [len({found[n] for n in group}) for group in (range(1, 21), range(100, 130), (201, 202))] == [1, 1, 1]
    assert len(set(found.values())) == 3


LINES = [(1, "Menu\nfirst text\n MENU "), (2, "menu\nsecond\n\n"), (3, None), (4, ""), (5, "É\nmenu"), (6, "é")]


@pytest.mark.parametrize("keep_first, want", [
    (False, [(1, "first text", 3, 2), (2, "second\n\n", 4, 1), (3, "", 1, 0), (4, "", 1, 0), (5, "É", 2, 1), (6, "é", 1, 0)]),
    (True, [(1, "Menu\nfirst text", 3, 1), (2, "second\n\n", 4, 1), (3, "", 1, 0), (4, "", 1, 0), (5, "É", 2, 1), (6, "é", 1, 0)]),
])
def test_recurring_lines_go(documents, keep_first, want):
    found = drop_recurring_lines(documents(LINES), 2, keep_first)
    assert found.columns == ["doc_id", "text", "class_id", "n_lines", "n_dropped"]
    assert sorted((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()) == want


def test_bitmaps_of_long_documents(documents):
    lines = [f"line {i}" for i in range(300)]
    for at in (0, 63, 64, 200):
        lines[at] = "shared"
    rows = [(1, "\n".join(lines)), (2, "shared"), (2, "shared")]
    keep = {r["doc_id"]: r["keep"] for r in line_bitmaps(documents(rows), 2, False).collect()}
    assert [i for i in range(64 * len(keep[1])) if not keep[1][i // 64] >> i % 64 & 1] == [0, 63, 64, 200]
    assert len(keep[1]) == 4 and keep[2] == [-2]
    left = {r["doc_id"]: r["text"] for r in drop_recurring_lines(documents(rows), 2, False).collect()}
    assert left == {1: "\n".join(x for x in lines if x != "shared"), 2: ""}
    assert drop_recurring_lines(documents([]), 2).collect() == []


def test_repeated_passages_are_found_wherever_they_stand(documents):
    passage = ". ".join(" ".join(prose(i, 12)) for i in range(6)) + "."
    rows = [(5, "Ü here it comes " + passage + " and goes"), (2, passage), (8, "Nothing of it in this text. " * 3), (9, None), (10, "")]
    found = repeated_passages(documents(rows))
    (row,) = found.collect()
    text = dict(rows)[5]
    assert (row["doc_id"], row["first_doc_id"]) == (5, 2)
    assert text[row["start"]:row["end"]] == passage[passage.index(".") + 2:]
    left = {r["doc_id"]: (r["text"], r["kept_spans"]) for r in without_passages(documents(rows), found).collect()}
    assert left[5][0] == text[:row["start"]] + text[row["end"]:] == "".join(text[a:b] for a, b in left[5][1])
    assert left[2][0] == passage and left[9][0] == ""
    assert repeated_passages(documents([])).collect() == []


def test_quoted_sentences_and_a_short_last_one_belong_to_their_passage(documents):
    said = "".join(f"\u201c{' '.join(prose(i, 12))}.\u201d " for i in range(3)) + "The end."
    rows = [(1, "(Something " + " ".join(prose(8, 6)) + " else!) " + said), (2, " ".join(prose(9, 6)) + '?" ' + said), (3, "The end.")]
    (row,) = repeated_passages(documents(rows)).collect()
    assert (row["doc_id"], row["first_doc_id"], row["n_words"]) == (2, 1, 38)
    assert rows[1][1][row["start"]:row["end"]] == said


@pytest.mark.parametrize("common", [1e-4, 0.01, 1])
@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_boilerplate_lines_of_whole_tables_equal_plain_python(spark, request, monkeypatch, folder, common):
    monkeypatch.setattr(hot_keys, "COMMON", common)
    folder = request.getfixturevalue(folder)
    docs = {(r["doc_id"], r["text"] or "") for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    key = lambda line: re.sub("[A-Z]", lambda c: c[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    held = Counter(k for _, text in docs for k in {key(line) for line in text.split("\n")} if k)
    want = set()
    for i, text in docs:
        lines = text.split("\n")
        kept = [line for line in lines if held[key(line)] < 10]
        want.add((i, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert {tuple(r) for r in boilerplate_lines(spark, folder).collect()} == want


def test_pairs_within_a_crowd_of_similar_texts_do_not_depend_on_leaders(documents, monkeypatch):
    """Pairs of copies with a changed word; all share a long form, which does not make them near enough."""
    none = lambda texts: texts.select("text_id", F.array("text_id").alias("leaders")).limit(0)
    monkeypatch.setattr(near_duplicates, "central_leaders", none)
    monkeypatch.setattr(near_duplicates, "least_altered", lambda texts: texts.select(F.col("text_id").alias("a"), F.col("text_id").alias("b")).limit(0))
    form, rows = prose("form", 300), []
    for i in range(150):
        own = prose(i, 50)
        rows += [(2 * i, " ".join(form + own)), (2 * i + 1, " ".join([*form, *own[:-8], "changed", *own[-7:]]))]
    assert {i: c for _, i, c, _ in classes(documents(rows))} == {i: i // 2 * 2 for i in range(300)}


def test_texts_alike_mostly_in_a_form_that_all_share_are_linked(documents):
    """Pairs with more than 0.8 of their shingles in common, but less of their weight, as the form weighs little."""
    form, rows = prose("form", 400), []
    for i in range(30):
        own = prose(i, 40)
        rows += [(2 * i + j, " ".join(form + own + prose(f"{i}-{j}", 46))) for j in (0, 1)]
    assert {i: c for _, i, c, _ in classes(documents(rows))} == {i: i // 2 * 2 for i in range(60)}


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_no_link_between_documents_of_whole_tables_is_lost(spark, request, folder):
    docs = spark.read.parquet(f"{request.getfixturevalue(folder)}/documents.parquet").select("doc_id", "text")
    held, having = {}, {}
    for i, text in docs.dropna().distinct().collect():
        words = [re.sub("[A-Z]", lambda c: c[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text)]
        held[i, text] = {tuple(words[at:at + 5]) for at in range(max(len(words) - 4, min(len(words), 1)))}
        for shingle in held[i, text]:
            having.setdefault(shingle, []).append((i, text))
    common = Counter(pair for those in having.values() for pair in itertools.combinations(those, 2))
    links = [(a, b) for (a, b), n in common.items() if n >= 0.8 * (len(held[a]) + len(held[b]) - n)]
    found = {(r["doc_id"], r["text"]): r["class_id"] for r in near_duplicate_classes(docs).join(
        docs.withColumn("text_id", F.xxhash64("text")), ["doc_id", "text_id"]).collect()}
    assert links and [(a[0], b[0]) for a, b in links if found[a] != found[b]] == []
