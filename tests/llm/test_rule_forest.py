"""Rule statistics against plain Python, and the forest on made-up good and bad texts."""

from __future__ import annotations

import random
import re

import pytest

from loadlens.llm import rule_forest

ODD = [None, "", " \n\t", "one", "a b c a b c", "a b c d", "x\nx\n x\n\n\nx\n", "#tag & <b>|50%|*$", "ÉTÉ été été 中文", "a a a a a", "same text", "same text", "z" * 5000]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    again = {k + step for k, run in enumerate(runs) if runs.count(run) > 1 for step in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def sentence(draw, n):
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 7))) for _ in range(n))


def test_statistics(spark, documents):
    draw = random.Random(6)
    texts = [*ODD, *("\n".join(" ".join(draw.choice("ab") for _ in range(3)) for _ in range(30)) for _ in range(5))]
    found = {r.doc_id: tuple(r)[1:6] for r in rule_forest.rule_statistics(documents(texts)).collect()}
    assert found == {k: plain(text) for k, text in enumerate(texts)}


def test_unusual_texts_go(spark, documents):
    draw = random.Random(7)
    good = [sentence(draw, draw.randint(60, 200)) for _ in range(300)]
    bad = [" ".join(w + "###" for w in sentence(draw, 90).split()) if k % 2 else sentence(draw, 90).upper().replace(" ", "!! ") for k in range(20)]
    texts = [*good, *bad, *ODD]
    labels = spark.createDataFrame([(k, int(k < 300)) for k in range(320) if k % 2 or k % 3], "doc_id long, quality int")
    found = {r.doc_id: r for r in rule_forest.judge_documents(spark, documents(texts), labels).collect()}
    assert len(found) == len(texts)
    assert sum(found[k].kept for k in range(300)) >= 298
    assert sum(found[k].kept for k in range(300, 320)) <= 1
    assert all(found[k].base_failed and not found[k].kept for k in range(320, len(texts)))


@pytest.mark.parametrize("texts", [[], [None], ["one text only " * 30]])
def test_without_labels(spark, documents, texts):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    found = rule_forest.judge_documents(spark, documents(texts), labels).collect()
    assert [r.kept for r in found] == [not r.base_failed for r in found] and len(found) == len(texts)
