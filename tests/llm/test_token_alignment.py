"""Alignments against a plain version that compares all pairs of tokens; all texts are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from loadlens.llm import token_alignment

ODD = [None, "", " ", "a", "  two  spaces ", "tab\t\tand\n\nlines \n", "été — ÉTÉ, 中文字符。 ok", "▁ is a piece's space", "<s> <|endoftext|> </s>", "a\x00b", "é   x", "😀😀 y", "same same", "same same"]


def plain(texts, known):
    """Groups and overlapping pairs of every text, by comparing all tokens."""
    out = []
    for text in texts:
        spaced = (" " + (text or "")).encode()
        a = known.first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = known.second.encode(text or "")
        sides = []
        for ids, table in ((a, known.bytes_a), (b, known.bytes_b)):
            at, spans = 0, []
            for i in ids:
                spans.append((at, at + len(table[i]), i))
                at += len(table[i])
            sides.append(spans)
        joined = [b"".join(table[i] for i in ids) for ids, table in ((a, known.bytes_a), (b, known.bytes_b))]
        if not text or joined != [spaced, spaced]:
            out.append(([], [], [], []))
            continue
        links = [(x[2], y[2]) for x in sides[0] for y in sides[1] if x[0] < y[1] and y[0] < x[1]]
        ends = sorted({x[1] for x in sides[0]} & {y[1] for y in sides[1]})
        groups = []
        for low, high in zip([0, *ends[:-1]], ends):
            groups.append("|".join(",".join(str(t[2]) for t in side if low < t[1] <= high) for side in sides))
        out.append((a, b, groups, links))
    return out


@pytest.mark.parametrize("piece_bytes, lookup_pairs", [(1 << 16, 2_000_000), (40, 7)])
def test_alignment(spark, documents, tokenizers, piece_bytes, lookup_pairs):
    draw = random.Random(4)
    parts = ["word", "Überlänge", "it's", "1,234.5", "中文", "naïve", "x", "...", "\n", "  ", "😀", "antidisestablishment"]
    texts = [*ODD, *(" ".join(draw.choice(parts) for _ in range(n)) for n in (3, 40, 200, 200)), "unbroken" * 40, "。中文" * 60]
    known = token_alignment.vocabularies(f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
    expected = plain(texts, known)
    counts = Counter(link for *_, links in expected for link in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    found = {r.doc_id: r for r in token_alignment.align_tokens(spark, documents(texts), piece_bytes=piece_bytes, lookup_pairs=lookup_pairs).collect()}
    assert set(found) == set(range(len(texts)))
    for k, (a, b, groups, links) in enumerate(expected):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert tuple(found[k]) == (
            k, len(a), len(b), len(groups), len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), digest), texts[k]


def test_fragments_join_in_any_order(tokenizers):
    known = token_alignment.vocabularies(f"{tokenizers}/byte_bpe_50k.json", f"{tokenizers}/piece_bpe_32k.model")
    text = " " + "naïve élan of it's 3.14 Überraschung été et déjà vu " * 6
    whole = token_alignment.closed(next(token_alignment._tokens(known, [(0, text.encode(), 0, text.encode())])))
    parts = [token_alignment.Fragment.of(t) for t in token_alignment._tokens(known, list(token_alignment.pieces(text.encode(), 9)))]
    assert any(p.tail is not None and len(p.tail.a) + len(p.tail.b) for p in parts)
    draw = random.Random(5)
    for _ in range(20):
        left = list(parts)
        while len(left) > 1:
            k = draw.randrange(len(left) - 1)
            left[k:k + 2] = [left[k] + left[k + 1]]
        assert left[0].whole().text == whole.text and (left[0].whole().links == whole.links).all()


def test_no_documents(spark, documents):
    assert token_alignment.align_tokens(spark, documents([])).collect() == []
