"""Repeated passages planted in made-up documents, against a search for every window."""

import random
from collections import defaultdict

from strata.llm.passages import drop_repeats, remove_words, repeated_passages


def _documents():
    draw = random.Random(4)
    word = lambda: "".join(draw.choices("abcdefghij", k=6))
    text = lambda n: [word() for _ in range(n)]
    shared, short, hot = text(60), text(49), text(80)
    docs = [text(200) + shared + text(30), shared + text(90), text(10) + shared, text(40) + short + text(40), short + text(70)]
    docs += [text(draw.randrange(60)) + hot + text(draw.randrange(60)) for _ in range(30)]
    whole = text(120)
    docs += [whole, whole, text(300), text(20), ["la"] * 400, hot + text(5) + hot]
    texts = [" ".join(d) for d in docs]
    texts[1] = texts[1].replace(" ", "\n", 20).replace(" ", "  ", 5)
    return texts + [None, "", "  "]


def _covered(texts, size=50):
    """Words of each text that lie in a window that another text holds; and those a smaller id holds."""
    places = defaultdict(list)
    for i, text in enumerate(texts):
        words = (text or "").split()
        for at in range(len(words) - size + 1):
            places[tuple(words[at : at + size])].append((i, at))
    every, later = defaultdict(set), defaultdict(set)
    for found in places.values():
        for i, at in found:
            if any(j != i for j, _ in found):
                every[i] |= set(range(at, at + size))
            if min(found)[0] < i:
                later[i] |= set(range(at, at + size))
    return every, later


def _words(spans):
    return {w for s in spans for w in range(s["first_word"], s["end_word"])}


def test_passages_match_window_search(spark):
    texts = _documents()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS at", "3 AS words")
    for rows_per_task, rows_per_group in ((100_000, 20_000), (20, 20_000), (100, 10), (100, 0)):
        got = {r["doc_id"]: r for r in repeated_passages(docs, rows_per_task=rows_per_task, rows_per_group=rows_per_group).collect()}
        every, later = _covered(texts)
        assert {i: _words(r["passages"]) for i, r in got.items()} == dict(every)
        assert {i: _words(r["spare"]) for i, r in got.items() if r["spare"]} == dict(later)


def test_repeats_are_cut_and_the_first_copy_stays(spark):
    texts = _documents()
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id long, text string, _of string")
    got = {r["doc_id"]: r["text"] for r in drop_repeats(docs).collect()}
    later = _covered(texts)[1]
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        if i not in later:
            assert got[i] == text
        else:
            assert got[i].split() == [w for n, w in enumerate(text.split()) if n not in later[i]]


def test_repeated_and_missing_ids_lose_no_text(spark):
    texts = _documents()
    passage = texts[1]  # also in the texts 0 and 2
    rows = [(0, texts[0]), (7, texts[2]), (7, texts[2]), (8, passage), (8, "another text under the same id"), (None, passage)]
    got = sorted(((r["doc_id"], r["text"]) for r in drop_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert [t for i, t in got if i in (0, 8, None)] == [t for i, t in sorted(rows, key=str) if i != 7]
    assert [len(t.split()) for i, t in got if i == 7] == [10, 10]


def test_remove_words():
    assert remove_words(" a b\n c  d", [(1, 3)]) == " a d"
    assert remove_words("a b", [(0, 2)]) == ""


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passages_around_a_common_phrase(spark):
    """A phrase that stands in every document must not hide the longer passages around it, in however many tasks."""
    draw = random.Random(8)
    text = lambda n: ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]
    phrase, ends = text(30), [text(12) for _ in range(12)]
    starts = [text(12) for _ in range(40)]
    docs = [text(9) + starts[draw.randrange(40)] + phrase + ends[draw.randrange(12)] + text(9) for _ in range(600)]
    texts = [" ".join(d) for d in docs]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    every, later = _covered(texts)
    for rows_per_task, rows_per_group in ((20, 20_000), (50, 100), (100_000, 20_000)):
        got = repeated_passages(rows, rows_per_task=rows_per_task, rows_per_group=rows_per_group).collect()
        assert {r["doc_id"]: _words(r["passages"]) for r in got} == dict(every)
        assert {r["doc_id"]: _words(r["spare"]) for r in got if r["spare"]} == dict(later)
