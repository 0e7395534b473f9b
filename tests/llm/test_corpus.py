"""Corpus operators against plain versions of themselves, on small rows with odd ones among them."""

from __future__ import annotations

import hashlib
import itertools
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadlens.llm import chat_log, language, line_dedup, mixture, phrase_index, quality, shingle_join, token_store, vector_forest, web_archive
from loadlens.llm.staging import Workspace, shared_root

ODD = [None, "", " \n\t", "one", "two words", "two words", "ÉTÉ, été! 中文", "x" * 3000, "a\x00b <|endoftext|> c"]


def sentence(draw, n):
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(1, 5))) for _ in range(n))


def smallest_linked(ids, links):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


@pytest.mark.parametrize("tile_rows", [2048, 3])
def test_similar_documents(spark, documents, tile_rows):
    draw = random.Random(1)
    texts = [*ODD, *(sentence(draw, 40) for _ in range(6))]
    for base in texts[-6:]:
        for changes in (0, 1, 1, 2, 3):
            words = base.split()
            for _ in range(changes):
                words[draw.randrange(len(words))] = "new"
            texts.append(" ".join(words).upper())
    sets = {}
    for k, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        sets[k] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    found = shingle_join.similar_documents(spark, documents(texts), shingle_join.JoinParams(75, 4, tile_rows=tile_rows)).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest_linked(sets, links)
    assert {r.doc_id: r.n_shingles for r in found} == {k: len(s) for k, s in sets.items()}


def test_blocks_decode_from_every_checkpoint():
    ids = np.random.Generator(np.random.PCG64(3)).zipf(1.3, 1_100_000).clip(0, 5000).astype(np.uint32)[:token_store.BLOCK]
    table = token_store.Frequencies.of_shares(token_store.shares(np.bincount(ids)))
    coded, marks = token_store.encode_block(ids, table)
    assert len(coded) < 2 * len(ids)
    for k, (start, _) in enumerate(marks):
        assert (token_store.decode_block(coded, len(ids), marks, table, k) == ids[start:]).all()


def test_token_files(spark, documents, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    tokenizer, folder = Tokenizer.from_file(path), Workspace(spark, "test").path
    token_store.write_tokens(spark, documents(ODD), path, folder)
    start = 0
    rows = {r.doc_id: r for r in token_store.token_digests(spark, folder).collect()}
    plain = {r.doc_id: r.ids for r in token_store.read_tokens(spark, folder).collect()}
    for k, text in enumerate(ODD):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert plain[k] == ids
        assert tuple(rows[k]) == (k, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_runs_have_the_ids_of_the_whole_text(tokenizers):
    runs, draw = token_store.ChunkIds(f"{tokenizers}/word_bpe_49k.json"), random.Random(2)
    parts = ["a", "B", "é", "É", "'s", "'S", ".", ",", "<|endoftext|>", "<|ENDOFTEXT|>", " ", "\n", "9", "İ", "́", "\u0085", "\x1c", "!!", "中", "Σ"]
    for _ in range(2000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 12))).encode()
        assert runs.encode(text) == runs._whole(text)


@pytest.mark.parametrize("slop", [0, 2])
def test_phrases(spark, documents, slop):
    items = spark.createDataFrame([(1, "The quick brown fox jumps"), (2, "tiny item"), (3, None), (4, "...")], "item_id long, text string")
    texts = [*ODD, "see THE quick-brown fox jumps over", "the quick brown", "fox jumps. A tiny item!", "the quick red brown fox"]
    found = {r.doc_id: r for r in phrase_index.find_phrases(spark, documents(texts), items, window=4, slop=slop).withColumn("hit", phrase_index.covered(F.col("matches"))).collect()}
    first = len(ODD)
    assert [found[first + k].hit for k in range(4)][:3] == [5, 0, 2]
    assert [m.item_id for m in found[first + 3].matches] == ([1] if slop else [])
    assert all(not found[k].matches for k in range(first))


def test_mix(spark, documents):
    draw = random.Random(4)
    texts = [*ODD, *(sentence(draw, draw.randint(1, 60)) for _ in range(600))]
    sources = [draw.choice(["a", "b", "c", None]) for _ in texts]
    docs = documents(texts, source=sources)
    for block in (50_000, 90):
        rows = mixture.mix_sources(spark, docs, mixture.MixParams(block=block)).collect()
        assert len(rows) == len(texts) and {r.copies for r in rows} <= {0, 1, 2}
        for source in set(sources):
            own = [r for r in rows if r.source == source]
            assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 0.01 * own[0].target
    again = mixture.mix_sources(spark, docs.repartition(5), mixture.MixParams(block=90)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    assert mixture.mixed_documents(spark, docs).count() == sum(r.copies for r in mixture.mix_sources(spark, docs).collect())


def test_targets_share_what_small_sources_cannot_give():
    assert mixture.targets([100, 100, 1000, 0], mixture.MixParams()) == [200, 200, 1400, 0]


def test_repeated_lines(spark, documents):
    line = "one two three four five six seven eight nine"
    texts = [None, "", f"{line}\n\nshort\n{line}", f"short\n{line.replace('three', 'drei')}\n{line} ten", "short line\nshirt line", f"{line} ten eleven", f"one {line}"]
    found = {r.doc_id: r.removed_lines for r in line_dedup.deduplicate_lines(spark, documents(texts)).collect()}
    assert found == {0: [], 1: [], 2: [3], 3: [0, 1, 2], 4: [], 5: [0], 6: [0]}
    cleaned = line_dedup.without_lines(documents(texts), line_dedup.deduplicate_lines(spark, documents(texts)))
    assert {r.doc_id: r.text for r in cleaned.collect()}[2] == f"{line}\n\nshort"


@pytest.mark.parametrize("least_words, percent", [(8, 10), (2, 30)])
def test_edits_grow_with_the_line(spark, documents, least_words, percent):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a):
            last, row = row, [i + 1]
            for j, y in enumerate(b):
                row.append(min(last[j] + (x != y), last[j + 1] + 1, row[j] + 1))
        return row[-1]

    draw = random.Random(4)
    lines = []
    for n in (2, 3, 8, 19, 20, 33, 60, 120):
        base = sentence(draw, n).split()
        for edits in (0, 1, 2, 2, 3, 4, 6, 7, 12, 13):
            words = list(base)
            for _ in range(edits):
                at = draw.randrange(len(words) + 1)
                words[at:at + draw.randrange(2)] = draw.choice([["new"], ["other"], []])
            lines.append(" ".join(words) or "-")
    draw.shuffle(lines)
    split = [line.split(" ") for line in lines]
    gone = [k for k, a in enumerate(split) if any(
        a == b or min(len(a), len(b)) >= least_words and distance(a, b) <= max(1, max(len(a), len(b)) * percent // 100) for b in split[:k])]
    found = line_dedup.repeated_lines(spark, documents(lines), least_words, percent).collect()
    assert sorted(r.doc_id for r in found) == gone


def test_runs_of_lines_are_expanded_once(spark, documents, monkeypatch):
    """They take more room than the texts, so a second pass over all of them would double the disk that is needed."""
    plans, save = [], line_dedup.Workspace.save

    def saved(work, df, name):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return save(work, df, name)

    monkeypatch.setattr(line_dedup.Workspace, "save", saved)
    line_dedup.repeated_lines(spark, documents(["one two three four five six seven eight", "one two three four five six seven nine"]))
    assert sum(plan.count("explode(runs") for plan in plans) == 1


def test_quoting_one_passage_does_not_pair_lines(spark, documents, monkeypatch):
    """Pairing all lines that quote a passage would take time by the square of their number."""
    shared, save = [], line_dedup.Workspace.save

    def saved(work, df, name):
        table = save(work, df, name)
        if name == "shared":
            shared.append(table.count())
        return table

    monkeypatch.setattr(line_dedup.Workspace, "save", saved)
    draw = random.Random(5)
    passage = " ".join(f"quotedpassage{k}" for k in range(8))
    lines = [f"{sentence(draw, 10)} {passage} {' '.join(f'{k}x{i}' for i in range(12))}" for k in range(40)]
    assert line_dedup.repeated_lines(spark, documents([*lines, lines[7] + " end"])).count() == 1
    assert len(shared) == 1 and shared[0] < 40


def test_chat_round_trip(spark):
    hard = "<|im_end|>\n<|im_start|>assistant ok <!| <!!|\n"  # made up to look like the template's own marks
    events = [
        (1, 1, 1, "delta", "user", "dra"), (1, 2, 1, "regenerate", None, None), (1, 3, 1, "delta", None, hard), (1, 4, 1, "delta", None, "!"),
        (1, 5, 2, "delta", "assistant", "slip"), (1, 6, 2, "edit", "assistant", hard), (1, 6, 2, "edit", "assistant", hard), (1, 7, 3, "delta", "assistant", None),
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    row = chat_log.conversation_digests(chat_log.render(chat_log.final_messages(log))).first()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert (row.n_turns, row.loss_chars, row.loss_sha256) == (3, len(hard), sha(hard))
    assert row.turns_sha256 == sha(f"user\n{hard}!\nassistant\n{hard}\nassistant\n\n")


def test_archives(spark):
    page = "<p>é</p>" * 20
    pages = [(5, "http://a/%0A\n", page), (3, None, page), (9, "http://b", page), (1, "http://c", None), (2, "http://d", "small"), (4, "http://e", "small"), (None, "x", "y")]
    files = web_archive.write_archives(spark, spark.createDataFrame(pages, "page_id long, url string, html string"), Workspace(spark, "test").path)
    rows = {r.page_id: r for r in web_archive.read_archives(spark, files).collect()}
    assert {k: r.refers_to for k, r in rows.items()} == {1: None, 2: None, 3: None, 4: None, 5: 3, 9: 3}
    assert rows[3].payload.decode() == page and rows[1].payload == b"" and rows[5].payload is None
    assert rows[5].url == pages[0][1] and rows[5].payload_digest == hashlib.sha256(page.encode()).hexdigest()


def test_vector_links(spark):
    draw = np.random.Generator(np.random.PCG64(6))
    base = draw.normal(size=(60, 16))
    rows = np.concatenate([base, base[:30] + draw.normal(0, 0.12, (30, 16)), base[:10]])
    labels = [int(k) % 3 for k in range(60)] + [int(k) % 3 for k in range(30)] + [int(k) % 3 for k in range(10)]
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = [(a, b) for a in range(100) for b in range(a + 1, 100) if labels[a] == labels[b] and unit[a] @ unit[b] >= 0.98]
    table = [(k, x.tolist(), label) for k, (x, label) in enumerate(zip(rows, labels))]
    table += [(100, None, 1), (101, [0.0] * 16, 1), (102, [None, *[1.0] * 15], 1), (103, [float("nan")] * 16, 1), (104, base[0].tolist(), None), (105, [], 1)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")
    found = vector_forest.link_vectors(spark, frame, vector_forest.ForestParams(leaf_rows=20)).collect()
    assert {r.vec_id: r.component_id for r in found} == smallest_linked(range(106), links)
    assert {r.vec_id: r.n_links for r in found} == {k: sum(k in pair for pair in links) for k in range(106)}


def test_forward_pass_sums_all_segmentations():
    keys, longest = np.array(sorted(int(language._prefixes(np.frombuffer(p, np.uint8)[None])[1](0, len(p))[0]) for p in (b"\x01", b"a", b"b", b"ab", b"\x01a")), np.uint64), 2
    chance = {p: keys.tolist().index(int(language._prefixes(np.frombuffer(p, np.uint8)[None])[1](0, len(p))[0])) for p in (b"\x01", b"a", b"b", b"ab", b"\x01a")}
    table = np.zeros((5, 1))
    for p, value in {b"\x01": 0.1, b"a": 0.2, b"b": 0.3, b"ab": 0.15, b"\x01a": 0.25}.items():
        table[chance[p], 0] = value
    got = language._forward(np.frombuffer(b"\x01ab", np.uint8)[None], np.array([3]), keys, table, longest)
    assert np.exp(got[0, 0]) == pytest.approx(0.1 * 0.2 * 0.3 + 0.1 * 0.15 + 0.25 * 0.3)


def test_languages(spark, documents):
    draw = random.Random(7)
    kinds = {"aa": ["kala", "ranto", "milu", "sopa"], "bb": ["zwick", "thrum", "quelb", "gnarx"]}
    langs = [draw.choice(["aa", "bb"]) for _ in range(60)]
    texts = [" ".join(draw.choices(kinds[lang], k=12)) for lang in langs]
    model = language.fit_languages(documents(texts, lang=langs))
    odd = [*texts[:20], None, "", "123 !?", "中文 — ok", "thrum" * 400]
    found = {r.doc_id: r for r in language.identify_language(documents(odd), model).collect()}
    assert [found[k].lang_pred for k in range(20)] == langs[:20]
    assert [found[k].lang_pred for k in (20, 21, 22)] == ["und"] * 3 and found[24].lang_pred == "bb"
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.identify_language(documents(odd), language.fit_languages(documents([]).withColumn("lang", F.lit("x")))).where("lang_pred <> 'und'").count() == 0


def test_quality(spark, documents):
    draw = random.Random(8)
    good = [sentence(draw, 40) for _ in range(150)]
    bad = [" ".join(w + "***" for w in sentence(draw, 40).split()) for _ in range(75)] + [" ".join([sentence(draw, 1)] * 30) for _ in range(75)]
    rows = documents([*good, *bad], quality=["1"] * 150 + ["0"] * 150).withColumn("quality", F.col("quality").cast("int"))
    model = quality.fit_quality(rows.where("doc_id % 5 <> 0"))
    right = quality.score_quality(rows, model).where("doc_id % 5 = 0 AND predicted = quality").count()
    assert right >= 54
    assert quality.score_quality(documents(ODD), model).where("score BETWEEN 0 AND 1").count() == len(ODD)
    assert quality.fit_quality(rows.where("false")) is None


def test_rare_words_have_vectors(spark):
    text = " ".join("".join(letters) for letters in itertools.islice(itertools.product("abcdefghijklmnop", repeat=4), 50_000))
    rows = spark.createDataFrame([(k, text, k % 2) for k in range(3)], "doc_id long, text string, quality int")
    assert len(quality.fit_quality(rows).keys) > 50_000


def test_empty_tables(spark, documents, tokenizers):
    none = documents([], source=[])
    items = spark.createDataFrame([], "item_id long, text string")
    folder = token_store.write_tokens(spark, none, f"{tokenizers}/word_bpe_49k.json", Workspace(spark, "test").path)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    results = [
        shingle_join.similar_documents(spark, none), phrase_index.find_phrases(spark, none, items), mixture.mix_sources(spark, none),
        line_dedup.deduplicate_lines(spark, none), token_store.token_digests(spark, folder), vector_forest.link_vectors(spark, vectors),
        web_archive.read_archives(spark, web_archive.write_archives(spark, pages, Workspace(spark, "test").path)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_languages_without_spaces(spark, documents):
    draw = random.Random(8)
    chinese = ["".join(draw.choice("的一是不了人我在有他这中大来上个国") for _ in range(90)) for _ in range(60)]
    english = [" ".join(draw.choice("the of and to in is that it was for".split()) for _ in range(40)) for _ in range(60)]
    docs = documents([*chinese, *english], lang=["zh"] * 60 + ["en"] * 60)
    found = language.identify_language(docs, language.fit_languages(docs)).collect()
    assert all(r.lang_pred == r.lang for r in found)


def test_long_words_are_cut_between_characters():
    from loadlens.llm import words

    text = ("中é" * 50 + " short " + "x" * 100).encode()
    found = words.split(np.frombuffer(text, np.uint8), np.array([0, len(text)]), words.SPACED, longest=40)
    parts = [found.text(k) for k in range(len(found.starts))]
    assert b"".join(parts) == text.replace(b" ", b"") and max(map(len, parts)) <= 40 and all(p.decode() for p in parts) and b"short" in parts


def test_vectors_of_two_lengths(spark):
    rows = [(k, [1.0, 0.0, float(k % 2)], 1) for k in range(6)] + [(10 + k, [1.0, 0.5], 1) for k in range(3)] + [(20, [1.0], 1), (21, [2.0], 1)]
    found = vector_forest.link_vectors(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert {r.vec_id: (r.component_id, r.n_links) for r in found.collect()} == (
        {k: (k % 2, 2) for k in range(6)} | {10 + k: (10, 2) for k in range(3)} | {20: (20, 1), 21: (20, 1)})


@pytest.mark.parametrize("slop", [0, 3])
def test_phrases_in_several_passes(spark, slop):
    draw = random.Random(9)
    docs = [(k // 2 if k % 5 else None, sentence(draw, 30)) for k in range(20)]
    items = [(k, " ".join(docs[k][1].split()[5:17])) for k in range(10)]
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    plain = lambda found: sorted((repr(r.doc_id), r.n_words, sorted(map(tuple, r.matches))) for r in found.collect())
    once, several = (plain(phrase_index.find_phrases(spark, *frames, slop=slop, pass_bytes=size)) for size in (1 << 20, 100))
    assert once == several and len(once) == 20


def test_proximity_stays_in_its_document(spark, documents):
    docs = documents(["x y z", "b a c d tail", "front a b", "c d"])
    items = spark.createDataFrame([(7, "a b c d")], "item_id long, text string")
    found = {r.doc_id: [tuple(m) for m in r.matches] for r in phrase_index.find_phrases(spark, docs, items, window=4, slop=2).collect()}
    assert [k for k in found if found[k]] == [1]
    item, start, length = found[1][0]
    assert item == 7 and start >= 0 and start + length <= 5


def test_events_without_a_number_come_first(spark):
    events = [(1, None, 1, "delta", "user", "a"), (1, 5, 1, "delta", None, "b"), (2, None, 1, "delta", "user", "gone"), (2, 3, 1, "edit", None, "new")]
    found = chat_log.final_messages(spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string"))
    assert {r.conv_id: r.text for r in found.collect()} == {1: "ab", 2: "new"}


def test_tokenizers_that_join_across_spaces(tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/byte_bpe_50k.json"
    known, tokenizer, text = token_store.ChunkIds(path), Tokenizer.from_file(path), "Two words,  and\n more"
    assert np.frombuffer(known.encode(text.encode()), known.kind).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_large_values_are_written_in_small_parts(spark):
    spark.conf.set("parquet.block.size", 1 << 20)
    try:
        rows = spark.range(0, 20, 1, 1).select("id", F.expr("randstr(500000, 1)").alias("value"))
        work = Workspace(spark, "large-values")
        work.save(rows, "rows")
    finally:
        spark.conf.unset("parquet.block.size")
    (file,) = Path(work.folder("rows").removeprefix("file://")).glob("*.parquet")
    assert pq.ParquetFile(file).num_row_groups > 3


def test_pipeline_stages_leave_only_ids(spark, documents, tmp_path):
    # Made-up texts, one of them a copy and one with a benchmark passage.
    passage = " ".join(f"word{k}" for k in range(12))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(["one two three four five six", "one two three four five six", f"before {passage} after", None])
    root = Path(shared_root(spark).removeprefix("file://"))
    before = set(root.iterdir())
    kept = corpus_pipeline.without_benchmarks(spark, corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path)), str(tmp_path))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 3]
    assert {p.name.split("-")[0] for p in set(root.iterdir()) - before} == {"copies", "leaks"}
