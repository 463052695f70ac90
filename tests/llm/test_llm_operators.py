"""The language-model operators against brute force, exact round trips and held-out labels.

All texts, chat turns and labels here are made up for the tests.
"""

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventstar.llm import bpe, chat, components, language, mixing, quality, simhash, substrings, token_files, toxicity, vectors
from eventstar.llm.tokens import SPLIT_PATTERN
from eventstar.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " \n\t ", "one", "a" * 3000, "  two\r\n\n words ", "don't <|endoftext|> 12,5 é à\u0085\n b  　c",
             "😀 漢字 \\ </turn>", "x y " * 500]


def words(seed, n, size=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = ODD_TEXTS + [" ".join(words(k, 60 + k)) for k in range(20)]
    shared = " ".join(words(99, 45))
    texts += [f"{a} {shared}\n{b}" for a, b in zip("abcdef", "ghijkl")]
    texts += [texts[12]] * 3 + [texts[12] + " more"]
    rows = [(i, t, ["en", None][i % 2], ["a", "b", "", None][i % 4], 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.collect()}


def test_components_of_chains_stars_and_loops(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(k, 5) for k in range(6, 40)] + [(70, 70), (None, 3)]
    found = dict(map(tuple, components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {k: 100 for k in range(100, 161)} | {k: 5 for k in range(5, 40)} | {70: 70}


def test_near_links_reach_what_all_pairs_reach(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 40).astype(np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, n, replace=False)) for n in rng.integers(0, 7, 400)]
    marks = np.unique(np.array([int(base[k % 40]) ^ f for k, f in enumerate(flips)], np.uint64))
    root = list(range(len(marks)))
    for i in range(len(marks)):
        for j in np.flatnonzero(np.bitwise_count(marks ^ marks[i]) <= 4):
            a, b = root[i], root[j]
            root = [min(a, b) if r in (a, b) else r for r in root]
    df = spark.createDataFrame([(int(m),) for m in marks.view(np.int64)], "fingerprint long")
    found = dict(map(tuple, components.connected_components(simhash.near_links(df, 4)).collect()))
    got = [found.get(int(m), int(m)) for m in marks.view(np.int64)]
    assert len({*zip(got, root)}) == len(set(got)) == len(set(root))


def test_near_duplicate_groups(docs, empty):
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    texts = texts_of(docs)
    assert len(found) == len(texts)
    assert {found[i].fingerprint for i in (0, 1, 2)} == {"0" * 16} and found[2].component_id == 0
    copies = [i for i, t in texts.items() if t == texts[12]]
    assert {found[i].component_id for i in copies} == {12}
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.component_id for r in found.values()})
    assert simhash.near_duplicate_groups(empty).count() == 0


@pytest.mark.parametrize("crowd", [2, 10_000])
def test_repeated_passages_equal_brute_force(docs, empty, crowd, monkeypatch):
    monkeypatch.setattr(substrings, "CROWD", crowd)
    seen, want = set(), {}
    for i, text in sorted(texts_of(docs).items()):
        own = (text or "").encode().split()
        gone = [False] * len(own)
        for k in range(len(own) - 19):
            run = tuple(own[k:k + 20])
            if run in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(run)
        want[i] = (len(own), sum(gone), b" ".join(w for w, g in zip(own, gone) if not g))
    clash = docs.withColumn("row", F.lit("x")).withColumn("spans", F.lit(1)).withColumn("n_words", F.lit("old"))
    out = substrings.remove_repeated_passages(clash)
    assert out.columns == [*docs.columns, "row", "spans", "n_words", "n_removed"]
    assert {r.doc_id: (r.n_words, r.n_removed, b" ".join((r.text or "").encode().split())) for r in out.collect()} == want
    assert sum(n for _, n, _ in want.values()) > 400
    assert substrings.remove_repeated_passages(empty).count() == 0


def test_chats_come_back_from_their_text(spark):
    tricky = ["\\### Assistant: </turn> ok", "</turn>\n### user: x", "a\\\\b", "<\\/turn>", "\\", "</turn", "", None, "r: x\\;"]
    rows = [(c, t, role, text) for c, text in enumerate(tricky)
            for t, role in enumerate(["user", "assistant", tricky[(c + 1) % len(tricky)], "assistant"])]
    rows += [(None, None, None, None), (50, 1, "user", "same"), (50, 1, "user", "same")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.digest_chats(chat.format_chats(df)).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted(((t or -1, r or "", x or "") for c, t, r, x in rows if c == conv))
        told = "".join(f"{r}\n{x}\n" for _, r, x in own)
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert found[conv].n_turns == len(own) and found[conv].loss_chars == len(loss)
        assert found[conv].turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert "Python" not in chat.format_chats(df)._jdf.queryExecution().toString()
    assert chat.format_chats(df.limit(0)).count() == 0


def test_byte_bpe_equals_tiktoken_and_comes_back(docs, empty):
    ranks = tokenizer("byte_bpe_50k.tiktoken")
    with open(ranks, "rb") as lines:
        known = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=known, special_tokens={})
    texts = texts_of(docs)
    for r in bpe.encode_texts(docs, ranks).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
    assert bpe.encode_texts(empty, ranks).count() == 0


def test_token_files_hold_every_document_in_order(spark, docs, empty):
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as source:
        text = source.read()
    plain = Tokenizer.from_str(text)
    plain.encode_special_tokens = True
    folder = new_run_dir(spark, "test-token-files")
    folder = folder if ":" in folder else f"file://{folder}"
    token_files.write_token_files(docs, text, folder, 2)
    start = 0
    for (i, own), r in zip(sorted(texts_of(docs).items()), token_files.read_token_files(spark, folder).orderBy("doc_id").collect()):
        ids = [*plain.encode(own or "", add_special_tokens=False).ids, 2]
        assert (r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) == (i, start, ids)
        start += len(ids)
    file = spark.read.parquet(f"{folder}/files").orderBy("least").first()
    assert token_files.TokenFile(folder, file.file).find(0) == np.array([2], "<u4").tobytes()
    token_files.write_token_files(empty, text, folder + "-empty", 2)
    assert token_files.read_token_files(spark, folder + "-empty").count() == 0


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_NUMBERS", 2000)
    rng = np.random.default_rng(2)
    matrix = np.round(rng.normal(0, 0.3, (300, 20)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(matrix)] + [(500, None), (520, [1.0, None]), (540, [float("nan")] * 20)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = np.floor(64 * matrix.astype(np.float32).astype(float)).astype(int)
    want = set()
    for i in range(0, 300, 20):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((np.arange(300), -scores)) if j != i][:20]
        want |= {(i, k + 1, int(j), int(scores[j])) for k, j in enumerate(order)}
    assert {tuple(r) for r in vectors.top_inner_products(df, F.col("vec_id") % 20 == 0).collect()} == want
    assert vectors.top_inner_products(df.limit(0), F.lit(True)).count() == 0


def test_targets_share_all_words_below_their_bounds(spark, docs, empty):
    sizes = {"a": 100, "b": 1000, "c": 5000, "d": 10, "e": 300, "f": 0, None: 50}
    df = spark.createDataFrame(list(sizes.items()), "source string, size long")
    target = {r.source: r.target for r in mixing.source_targets(df, (5, 2, 1), 3.0).collect()}
    weight = dict(zip(sorted(k for k in sizes if k) + [None], (5, 2, 1) * 3))
    want, open_ = {}, set(sizes)
    while True:  # share by weight, fix those above their bound, and share the rest again
        left = sum(sizes.values()) - sum(want.values())
        share = {k: left * weight[k] / sum(weight[j] for j in open_) for k in open_}
        over = {k for k in open_ if share[k] > 3 * sizes[k]}
        if not over:
            break
        want |= {k: 3 * sizes[k] for k in over}
        open_ -= over
    assert target == pytest.approx(want | share)
    mixed = mixing.mix_sources(docs, (5, 2, 1))
    rows = mixed.collect()
    assert len(rows) == docs.count() and all(r.copies <= 3 for r in rows)
    assert mixing.repeat_documents(mixed).count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(empty, (5, 2, 1)).count() == 0


def held_out(rows, truth):
    return np.mean([truth[r.doc_id] == r[1] for r in rows])


def test_learnt_operators_on_documents_kept_aside(spark, data_dir, docs, empty):
    source = str(data_dir / "sf0.01")
    corpus, labels = (spark.read.parquet(f"{source}/{t}.parquet") for t in ("documents", "labels"))
    model = language.fit(corpus, tokenizer("byte_bpe_multi_50k.tiktoken"))
    aside = corpus.filter(~language.in_training(F.col("doc_id")) & F.col("lang").isNotNull())
    truth = {r.doc_id: r.lang for r in aside.collect()}
    assert held_out(language.predict_language(aside, model).filter("lang_pred != 'und'").collect(), truth) > 0.97
    odd = {r.doc_id: r for r in language.predict_language(docs, model).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in odd.values())

    network = toxicity.fit(corpus, labels)
    marked = labels.filter(~toxicity.in_training(F.col("doc_id")))
    truth = {r.doc_id: r.toxic for r in marked.collect()}
    scored = toxicity.score_toxicity(corpus.join(marked, "doc_id", "left_semi"), network)
    assert held_out(scored.select("doc_id", (F.col("score") >= 0.5).cast("int")).collect(), truth) > 0.85
    assert toxicity.keep_clean(docs, network).columns == docs.columns
    assert toxicity.fit(corpus, labels.limit(0)) is None and toxicity.keep_clean(docs, None).count() == docs.count()

    trees = quality.fit(corpus.filter("doc_id % 2 = 0"), labels)
    truth = {r.doc_id: r.quality == 1 for r in labels.filter("doc_id % 2 = 1").collect()}
    judged = quality.judge_quality(corpus.join(labels.filter("doc_id % 2 = 1"), "doc_id", "left_semi"), trees)
    assert held_out(judged.filter("not base_failed").select("doc_id", "kept").collect(), truth) > 0.9
    worse = np.tile(np.array([200, 5, 0, 0, 0, 0, 0.02, 0.1, 20, 0.6]), (50, 1))
    worse[:, 2] = np.linspace(0, 2, 50)
    assert (np.diff(quality.score(trees, worse)) <= 1e-12).all()  # more symbols never help
    for out in (language.predict_language(empty, model), toxicity.score_toxicity(empty, network), quality.judge_quality(empty, trees)):
        assert out.count() == 0


def test_toxicity_learns_from_every_labelled_document(spark, monkeypatch):
    # Made-up texts. Only one toxic document in fifty holds the second insult.
    rows = [(i, ("zorple" if i % 100 == 1 else "blarg") + f" you word{i % 7}" if i % 2 else f"kind word{i % 7} you", "en")
            for i in range(9000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    monkeypatch.setattr(toxicity, "EPOCHS", 1)
    learnt = []
    start = toxicity._start
    monkeypatch.setattr(toxicity, "_start", lambda seen, total: learnt.append(total.sum()) or start(seen, total))
    network = toxicity.fit(docs, labels)
    usable = labels.filter(toxicity.in_training(F.col("doc_id")))
    assert learnt[0] == usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(5)) != 0).count()
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs.filter("doc_id < 200"), network).collect()}
    assert all((score >= 0.5) == bool(i % 2) for i, score in scores.items())
