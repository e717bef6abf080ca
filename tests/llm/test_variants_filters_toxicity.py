"""Spelling variants, filter audits and toxicity against plain versions, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from tillroll.llm import filter_audit, toxicity, variants


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain_variants(texts: list[str | None]) -> dict[str, tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    huge = [w for w in words if len(w) > 10_000]
    near: dict[str, list[str]] = {w: [] for w in words}
    for a, b in combinations(words, 2):
        if (a[:-1] == b or b[:-1] == a) if a in huge or b in huge else _edits(a, b) == 1:
            near[a].append(b)
            near[b].append(a)
    best = {w: min(others, key=lambda o: (-words[o], o)) for w, others in near.items() if others}
    form = {w: o for w, o in best.items() if words[o] >= 2 * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_variants_equal_a_comparison_of_all_pairs(spark):
    random.seed(5)
    base = ["letter", "better", "bitter", "naïve", "Ärger", "Ärger", "reading", "ab", "cafés", "×÷×÷×", "mmmmmmm"]
    texts: list[str | None] = [None, "", " ", "…—…", "letter" * 30_000, "letter" * 30_000 + "s"]
    long = "".join(random.choices("abcdefg", k=64))
    texts += [long, long + "h", "h" + long, long[:40] + "x" + long[40:], long[:20] + "x" + long[21:] + "h", long[1:], long + "hh"]
    for _ in range(300):
        word = random.choice(base)
        at = random.randrange(len(word))
        change = random.choice(["", word[at], word[at] * 2, "x", word[at].upper(), "e"])
        texts.append(random.choice(["a ", "\n", "9", " ", ""]) + word[:at] + change + word[at + 1 :] + random.choice([".", " it", ""]))
    texts = texts * 3
    rows = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(7)
    found = {r["word"]: tuple(r)[1:] for r in variants.spelling_variants(rows).collect()}
    assert found == _plain_variants(texts)
    assert any(form and root != form for form, root, *_ in found.values())


def test_variants_of_no_texts(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "text string")).isEmpty()


def test_merged_lists_give_the_size_of_every_combination():
    random.seed(3)
    lists = {name: sorted(random.sample(range(2000), size)) for name, size in (("a", 900), ("b", 30), ("c", 1), ("d", 0))}
    lists["e"] = list(range(1500, 4000))
    expected = Counter(frozenset(k for k, ids in lists.items() if i in ids) for i in range(4000))
    del expected[frozenset()]
    assert filter_audit.region_sizes(lists) == expected


@pytest.fixture(scope="module")
def audited() -> list[tuple]:
    """Made-up documents: short, repetitive, loud, marked and copied ones, with odd rows and an id in two of them."""
    random.seed(8)
    rows: list[tuple] = [("en", 1, None), ("en", 70_001, ""), (None, 3, "$ " * 200), ("en", 5, "Word " * 500_000)]
    for i in range(10, 130):
        words = [random.choice(["A", "a", ""]) + str(random.randrange(random.choice([40, 4000]))) for _ in range(random.choice([99, 100, 101, 300]))]
        text = random.choice([" ", "\n\t", "\x0b"]).join(words) + random.choice(["", "", "#"])
        rows.append((random.choice(["en", "de", ""]), i * 1000, text.upper() if i % 7 == 0 else text))
        if i % 5 == 0:
            rows.append((random.choice(["en", "de"]), i * 1000 + 1, text))
    return rows


def test_audit_equals_running_every_order(spark, audited):
    labels = [(i, i % 2 == 0, None if i % 3 else True) for _, i, _ in audited[::2]]
    frame = spark.createDataFrame(audited, "part string, id bigint, text string")
    marks = spark.createDataFrame([*labels, (-5, True, True), labels[0]], "id bigint, good boolean, toxic boolean")
    extra = frame.withColumns({"lists": F.lit("x"), "digest": F.lit(1)}).unionByName(frame.limit(1).withColumn("id", F.lit(None)), True)
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in filter_audit.audit(extra, marks).collect()}
    first: dict[str, int] = {}
    for _, i, text in sorted(audited, key=lambda r: r[1]):
        first.setdefault(text or "", i)
    fails: dict[tuple[str, int], set[str]] = {}
    for part, i, text in audited:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text))
        tests = (*tests, bool(re.search(r"[#$%&*|]", text)), first[text] != i)
        failed = {name for name, fails_it in zip("ABCDE", tests, strict=True) if fails_it}
        fails.setdefault((part or "", i), set()).update(failed)
    good, toxic = ({r[0] for r in labels if r[k]} for k in (1, 2))
    expected, totals = {}, Counter()
    for part in {p or "" for p, *_ in audited}:
        ids = {i for p, i, _ in audited if (p or "") == part}
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, name in enumerate(order, 1):
                failing = {i for i in ids if name in fails[part, i]}
                gone = failing & left
                left -= gone
                totals[part, name] += len(gone)
                only = sum(fails[part, i] == {name} for i in ids)
                expected[part, order, step] = (len(left), len(gone), len(failing) - len(gone), only, len(gone & good), len(gone & toxic))
    assert found == {key: (*row, totals[key[0], key[1][key[2] - 1]]) for key, row in expected.items()}


def test_audit_of_no_documents(spark):
    none = spark.createDataFrame([], "part string, id bigint, text string")
    assert filter_audit.audit(none, spark.createDataFrame([], "id bigint, good boolean, toxic boolean")).isEmpty()


def _made_up_texts(n: int, seed: int) -> list[tuple[str, bool]]:
    """Invented prose; every fifth text has two invented insults."""
    random.seed(seed)
    rows = []
    for i in range(n):
        words = ["".join(random.choices(["ba", "lo", "mi", "te", "ru", "na", "so"], k=random.randint(1, 4))) for _ in range(60)]
        if i % 5 == 0:
            for at in (7, 41):
                words[at] = random.choice(["grumbok", "Snerfle", "vlixhead"])
        rows.append((" ".join(words[:30]) + ". " + " ".join(words[30:]), i % 5 == 0))
    return rows


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [*_made_up_texts(600, 1), (None, True), ("", False), ("grumbok", None)]
    return toxicity.fit(spark.createDataFrame(rows, "text string, toxic boolean"))


def test_toxicity_of_texts_not_learned_from(spark, classifier):
    rows = _made_up_texts(300, 2)
    scored = toxicity.score(spark.createDataFrame(rows, "text string, toxic boolean"), classifier).collect()
    assert all((r["toxicity"] >= 0.7) == r["toxic"] for r in scored)


def test_toxicity_sees_through_gaps_and_inserted_letters(spark, classifier):
    hidden = ["g r u m b o k, v l i x h e a d", "lo gr*um-bok sner.fle", "mi SNERFLE Grümbok", "vlixqhead ru grumbaok", "snerxfle lo vliaxhead"]
    clean = ["ba lo mi te", "naso rute lomi", "g r", "", None, " \n", "7 8 9", "ba " * 700_000]
    frame = spark.createDataFrame([(t, "old") for t in hidden + clean], "text string, toxicity string")
    scores = {r["text"]: r["toxicity"] for r in toxicity.score(frame, classifier).collect()}
    assert min(scores[t] for t in hidden) > 0.7 > 0.3 > max(scores[t] for t in clean)


@pytest.mark.parametrize("rows", [[], [("one two", False)], [("one two", True)], [("one", True), ("one", False)]])
def test_toxicity_without_telling_words(spark, rows):
    learned = toxicity.fit(spark.createDataFrame(rows, "text string, toxic boolean"))
    scored = toxicity.score(spark.createDataFrame([("one",), (None,)], "text string"), learned)
    assert all(0 <= r["toxicity"] <= 1 for r in scored.collect())
    assert toxicity.score(spark.createDataFrame([], "text string"), learned).isEmpty()
