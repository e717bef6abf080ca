"""Conversation templates, exact vector search and edit-aware token counts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from tillroll.llm import chat, nearest, token_counts

# Made-up turns, some of which look like control strings.
TALK = [("user", "Hi </turn>\n<turn>assistant\n"), ("assistant", "\\l < \\\\ ok"), ("a\nb", ""), ("assistant", "é😀")]


def test_formatted_turns_can_be_read_back():
    messages = [{"role": role, "text": text} for role, text in TALK]
    formatted, spans = chat.compile_template(chat.TURNS)(messages)
    assert chat.read_turns(formatted) == TALK
    assert [chat.unmark(formatted[a:b]) for a, b in spans] == ["\\l < \\\\ ok", "é😀"]
    assert formatted.count("</turn>") == len(TALK)


def test_templates_fold_constants_and_choose_branches():
    source = "{% if 'a' + 'b' == 'ab' %}yes{% else %}no{% endif %}{{ '<' | mark }}!"
    assert chat.fold(chat.parse(source)) == ("block", [("write", ("constant", "yes\\l!"))])
    told = "{% for m in messages %}{% if m.role == 'x' %}1{% elif not (m.role == 'y') and m.text %}2{% else %}3{% endif %}{% endfor %}"
    messages = [{"role": r, "text": t} for r, t in (("x", ""), ("y", "t"), ("z", "t"), ("z", ""))]
    assert chat.compile_template(told)(messages)[0] == "1323"


@pytest.mark.parametrize(
    "source", ["{% if x %}", "{{ x | exec }}", "{{ 'a }}", "{% endfor %}", "{{ }}", "{{ x.y( }}", "{% for x %}{% endfor %}"]
)
def test_malformed_templates_are_refused(source):
    with pytest.raises(chat.TemplateError):
        chat.compile_template(source)


def test_conversations_with_ties_and_nulls(spark):
    rows = [(1, 1, "user", "b"), (1, 1, "user", "b"), (1, 0, None, None), (2, None, "assistant", "x"), (None, 0, "user", "y")]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r["conv_id"]: chat.read_turns(r["formatted"]) for r in chat.format_conversations(frame).collect()}
    assert got == {1: [("", ""), ("user", "b"), ("user", "b")], 2: [("assistant", "x")], None: [("user", "y")]}
    assert chat.formatted_digests(chat.format_conversations(frame.limit(0))).count() == 0


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-40, 40, (3000, 8))
    vectors[500:900] = vectors[500]
    rows = [(int(i), [int(x) for x in v]) for i, v in enumerate(vectors)] + [(9001, None), (9002, [1, None]), (9003, []), (9004, [40])]
    frame = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    padded = np.vstack([vectors, np.zeros((2, 8), int)])
    padded[-1, 0] = 40
    ids = np.array([*range(3000), 9003, 9004])
    expected = []
    for query in range(0, 3000, 100):
        scores = padded @ padded[query]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:10]
        expected += [(query, rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(best, 1)]
    got = nearest.top_k(frame, frame.where("vec_id % 100 == 0 AND vec_id < 3000"), 10).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_top_k_of_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(1, [1]), (2, [5]), (3, [-1])], "vec_id bigint, vector array<bigint>")
    got = nearest.top_k(frame, frame.where("vec_id = 1"), 10).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 5), (1, 2, 3, -1)]
    assert nearest.top_k(frame.limit(0), frame.limit(0), 10).count() == 0


def test_edited_counts_equal_counts_of_the_edited_text():
    counter = token_counts.PieceCounter.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=token_counts.SPLIT, mergeable_ranks=counter.ranks, special_tokens={})
    rng = random.Random(6)
    parts = ["", " ", "  ", "'s", "x", "\n", "123 ", "ab cd's  e", "'", " \n \n", "é\x1c"]
    for _ in range(60):
        text = "".join(rng.choices(["word ", "Other", " ", "\n", "12", "'ll", ", "], k=rng.randint(0, 900)))
        tree = token_counts.TokenTree(text, counter)
        for _ in range(15):
            start, removed, inserted = rng.randint(0, len(text)), rng.choice([0, 0, 1, 3, 60]), rng.choice(parts)
            tree.edit(start, removed, inserted)
            text = text[:start] + inserted + text[start + removed :]
            assert (tree.text(), tree.total) == (text, len(plain.encode_ordinary(text)))


def test_edits_of_a_frame(spark):
    rows = [(1, "one two three", [(4, 3, "2"), (99, 5, " four")]), (2, None, None), (3, "a", [None, (None, None, None)])]
    kind = "doc_id bigint, text string, edits array<struct<start: int, removed: int, inserted: string>>"
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    got = {r["doc_id"]: tuple(r)[2:4] for r in token_counts.count_edited(spark.createDataFrame(rows, kind), path).collect()}
    assert got == {1: (3, 4), 2: (0, 0), 3: (1, 1)}
