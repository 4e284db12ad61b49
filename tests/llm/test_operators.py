"""Corpus operators on small tables with odd rows, against plain versions of the same work.

All texts, keys and credentials here are made up for the tests.
"""

import base64
import gzip
import json
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flashgrid.llm import byte_bpe, decontaminate, language_id, minhash, ngram_lm, secret_scan, sharding, token_files, warc
from flashgrid.llm.chunks import SPLIT

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=5)) for _ in range(400)]


def prose(count):
    return " ".join(RANDOM.choices(WORDS, k=count))


def documents(spark, texts, ids=None):
    rows = [(i, t, "en", "site", len(t or ""), "clash") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, component_id string")


def plain_classes(texts, words, percent):
    sets = []
    for text in texts:
        w = (text or "").split()
        sets.append({tuple(w[k : k + words]) for k in range(max(len(w) - words + 1, min(len(w), 1)))})
    links = [(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets) if x and y and 100 * len(x & y) >= percent * len(x | y)]
    label = list(range(len(texts)))
    for _ in texts:
        for a, b in links:
            label[a] = min(label[a], label[b])
    return label


@pytest.mark.parametrize("block", [2_000_000, 500])
def test_near_copies_equal_brute_force(spark, block):
    first = prose(120).split()
    texts = [" ".join(first)]
    for _ in range(24):  # a chain: each copy changes a little more
        first = list(first)
        first[RANDOM.randrange(120)] = RANDOM.choice(WORDS)
        texts.append(" ".join(first))
    texts += [texts[3], None, "", "  ", "one", "one", "one two", prose(3000)] + [prose(60) for _ in range(20)]
    found = minhash.near_copy_classes(documents(spark, texts), minhash.NearCopies(words=2, block=block)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(plain_classes(texts, 2, 80)))


@pytest.mark.parametrize("sketches, crowd", [(16_384, 1024), (20, 1024), (16_384, 5), (20, 5)])
def test_near_copies_among_many_texts_of_common_words(spark, sketches, crowd):
    some = random.Random(8)
    texts = [some.sample(WORDS[:220], 40) for _ in range(4000)]
    texts += [[*text, "more"] for text in texts[:60]]
    options = minhash.NearCopies(words=1, percent=95, keys=4, width=1, sketches=sketches, crowd=crowd)
    found = minhash.near_copy_classes(documents(spark, [" ".join(t) for t in texts]), options).where("not kept").collect()
    assert {r.doc_id: r.component_id for r in found} == {4000 + k: k for k in range(60)}


def test_near_copies_among_texts_with_one_long_passage(spark):
    passage, texts = prose(100), []
    for _ in range(300):
        texts.append(f"{prose(40)} {passage} {prose(20)}")
    for k in range(0, 300, 10):  # near copies, some of them just similar enough and some not
        words = texts[k].split()
        words[: k // 10] = prose(k // 10).split()
        texts.append(" ".join(words))
    texts += [passage, None, "", "one"]
    options = minhash.NearCopies(words=2, crowd=20)
    found = minhash.near_copy_classes(documents(spark, texts), options).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(plain_classes(texts, 2, 80)))


def test_rare_shingles_bring_all_near_copies_together(spark):
    texts = [" ".join(RANDOM.sample(WORDS[:60], 30)) for _ in range(200)]
    for text in texts[:100]:
        words = text.split()
        words[: RANDOM.randrange(5)] = ["new"]
        texts.append(" ".join(words))
    sets = [set(t.split()) for t in texts]
    pairs = {(a, b) for a, x in enumerate(sets) for b, y in enumerate(sets) if a < b and 100 * len(x & y) >= 80 * len(x | y)}
    rows = minhash._rare_shingles(documents(spark, texts).selectExpr("doc_id AS id", "text"), minhash.NearCopies(words=1)).collect()
    met = {}
    for row in rows:
        met.setdefault(row.key, set()).add(row.id)
    assert len(pairs) > 50 and all(any({a, b} <= ids for ids in met.values()) for a, b in pairs)


def test_one_copy_stays_with_its_columns(spark):
    text = prose(50)
    docs = documents(spark, [text, text, text, None, "", text], [4, 2, 2, 7, 8, None])
    kept = minhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 2, 7, 8]
    assert minhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_archives_round_trip_and_offsets(spark, tmp_path):
    pages = [(1, "http://a.example/ü", "<p>é</p>"), (2, None, None), (3, "x", ""), (4, "y", "<p>é</p>"), (5, "z", "a\r\n\r\nb\0" * 3000)]
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/streams")
    warc.normalise(spark, f"{tmp_path}/streams", f"{tmp_path}/out")
    found = {r.page_id: r for r in warc.read_records(spark, f"{tmp_path}/out").collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {1: ("response", None), 2: ("response", None), 3: ("revisit", 2), 4: ("revisit", 1), 5: ("response", None)}
    assert bytes(found[5].payload).decode() == pages[4][2] and found[4].payload_bytes == 9
    for row in warc.read_index(spark, f"{tmp_path}/out").collect():
        (name,) = [n for n in os.listdir(f"{tmp_path}/out/kind=archive") if n.startswith(row.file)]
        with open(f"{tmp_path}/out/kind=archive/{name}", "rb") as file:
            file.seek(row.offset)
            assert row.id.encode() in gzip.decompress(file.read(row.length))


def test_archives_of_no_pages(spark, tmp_path):
    warc.write_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/streams")
    warc.normalise(spark, f"{tmp_path}/streams", f"{tmp_path}/out")
    assert warc.read_records(spark, f"{tmp_path}/out").count() == warc.read_index(spark, f"{tmp_path}/out").count() == 0


def test_rebalancing_moves_few_slots(tmp_path, spark):
    sizes = [RANDOM.randrange(1, 1000) for _ in range(2048)]
    even = sharding.SlotMap.even(8, 2048)
    balanced = even.rebalanced(sizes)
    held = [sum(s for s, o in zip(sizes, balanced.owner) if o == k) for k in range(8)]
    assert max(held) - min(held) < 1000 and balanced.version == 2
    assert sum(a != b for a, b in zip(even.owner, balanced.owner)) < 512
    balanced.save(spark.range(1), str(tmp_path / "map"))
    assert sharding.load_map(spark, str(tmp_path / "map")) == balanced


def test_shards_are_even_and_gapless(spark, tmp_path):
    rows = spark.range(3000).select(F.col("id"), (F.col("id") % 97).alias("size"))
    found = sharding.sharded(rows, "id", "size", str(tmp_path / "map"), 5).toPandas()
    assert all(sorted(g.place) == list(range(len(g))) for _, g in found.groupby("shard"))
    assert np.ptp(found.groupby("shard")["size"].sum()) <= 97


def test_byte_bpe_equals_rank_merging(spark):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        bpe = byte_bpe.ByteBpe(byte_bpe.read_ranks(file.read()))
    other = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=bpe.ranks, special_tokens={})
    texts = ["", "It's  a\n \n test ", "ab" * 3000, "<|endoftext|>"] + ["".join(RANDOM.choices(" \n\t\xa0aé'sT1²中😀.\0", k=9)) for _ in range(3000)]
    for text in texts:
        assert bpe.encode(text) == other.encode_ordinary(text)
        assert bpe.decode(bpe.encode(text)).decode() == text


def test_decoding_by_batches_keeps_rows_apart():
    tokens = pa.array([b"a", b"bc", b"\xff"], pa.binary())
    ids = pa.array([[0, 1], None, [], [2, 2, 0], [1]], pa.list_(pa.int32()))
    want = [b"abc", b"", b"", b"\xff\xffa", b"bc"]
    assert byte_bpe.decoded(tokens, ids).to_pylist() == want
    assert byte_bpe.decoded(tokens, ids[1:4]).to_pylist() == want[1:4]
    assert byte_bpe.decoded(tokens, ids[:0]).to_pylist() == []


def test_token_blocks_round_trip_and_find_damage():
    ids = np.random.default_rng(1).zipf(1.3, 1_200_000).clip(max=999).astype(np.uint32)
    coder = token_files.Coder(token_files.frequency_table(np.bincount(ids, minlength=1000)))
    block = token_files.pack_block(coder, [None, 3, 9], [ids[:0], ids[:7], ids[7:]])
    (docs, bounds, found), = token_files.unpack_blocks(coder, block + b"\n")
    assert docs == [None, 3, 9] and bounds.tolist() == [0, 0, 7, len(ids)] and (found == ids).all()
    with pytest.raises(ValueError):
        list(token_files.unpack_blocks(coder, block[:-1] + b"\0\n"))


def test_pair_model_sums_to_one(spark, tmp_path):
    texts = [prose(200) for _ in range(20)] + [None, ""]
    model = ngram_lm.train(documents(spark, texts), str(tmp_path / "model"))
    words = sorted({w for t in texts for w in (t or "").split()})
    after = WORDS[0]
    alone = model.score(pa.array([after]))["score"][0]
    pairs = model.score(pa.array([f"{after} {w}" for w in words] + [f"{after} unseen"]))["score"]
    ends = model.score(pa.array(words + ["unseen"]))["score"]
    starts = model.score(pa.array(["", *words]))
    assert model.tokens == 4022 and model.distinct == len(words) + 1
    assert starts["n_tokens"].tolist()[:2] == [1, 2] and np.isfinite([alone, *pairs, *ends]).all()
    # Of held-out text, sequences that follow the training text are likelier than shuffled ones.
    own = texts[0]
    assert model.score(pa.array([own]))["score"][0] > model.score(pa.array([" ".join(sorted(own.split()))]))["score"][0]


def plain_model(texts, order):
    """The chance of a word after others, by counts in dictionaries."""
    texts = [["<s>"] * (order - 1) + (t or "").split() + ["</s>"] for t in texts]
    counts = {order: Counter(tuple(t[k : k + order]) for t in texts for k in range(len(t) - order + 1))}
    for k in range(order - 1, 0, -1):
        counts[k] = Counter()
        for run, count in counts[k + 1].items():
            counts[k][run[1:]] += count if run[1] == "<s>" else 1
    taken = {k: ngram_lm._discounts([list(c.values()).count(n) for n in (1, 2, 3, 4)]) for k, c in counts.items()}

    def chance(run):
        if not run:
            return 1 / (len(counts[1]) + 1)
        known, less = counts[len(run)], taken[len(run)]
        after = [c for r, c in known.items() if r[:-1] == run[:-1]]
        if not after:
            return chance(run[1:])
        own = max(known[run] - less[min(known[run], 3)], 0)
        return (own + sum(less[min(c, 3)] for c in after) * chance(run[1:])) / sum(after)

    return chance


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_a_plain_model(spark, tmp_path, order):
    texts = [" ".join(RANDOM.choices("abcdefg", [9, 7, 5, 3, 2, 1, 1], k=RANDOM.randrange(9))) for _ in range(60)] + [None]
    model = ngram_lm.train(documents(spark, texts), str(tmp_path / "model"), order=order)
    chance = plain_model(texts, order)
    assert sum(chance((*"abc"[: order - 1], w)) for w in [*"abcdefg", "</s>", "unseen"]) == pytest.approx(1)
    asked = [*texts[:20], "", "unseen a b", "g g g g a"]
    for text, found in zip(asked, model.score(pa.array(asked))["score"]):
        words = ["<s>"] * (order - 1) + text.split() + ["</s>"]
        assert found == pytest.approx(sum(np.log10(chance(tuple(words[k : k + order]))) for k in range(len(words) - order + 1)))


def test_scores_with_a_very_frequent_word_equal_a_plain_model(spark, tmp_path):
    texts = [" ".join(RANDOM.choices("abcd", [20, 2, 1, 1], k=RANDOM.randrange(20))) for _ in range(60)]
    model = ngram_lm.train(documents(spark, texts), str(tmp_path / "model"))
    runs = np.zeros((3, 2), np.uint32)
    assert model.parts(runs, np.array([model.tokens * 3 // 5, 1]), np.array([0]))[1].max() > 1
    chance = plain_model(texts, 3)
    for text, found in zip(texts, model.score(pa.array(texts))["score"]):
        words = ["<s>", "<s>", *text.split(), "</s>"]
        assert found == pytest.approx(sum(np.log10(chance(tuple(words[k : k + 3]))) for k in range(len(words) - 2)))


def test_a_stored_model_takes_few_bytes_for_each_word(spark, tmp_path):
    words = np.random.default_rng(5).integers(0, 2000, (60, 1000))
    ngram_lm.train(documents(spark, [" ".join(map(str, text)) for text in words.tolist()]), str(tmp_path / "model"))
    assert sum(file.stat().st_size for file in (tmp_path / "model").iterdir()) < 30 * words.size


def test_languages(spark):
    rows = [(f"{a} {b} {a}", lang) for lang, words in (("xx", "kola mila tola"), ("yy", "éstre dröm wyk")) for a in words.split() for b in words.split()]
    docs = spark.createDataFrame(rows + [(None, "xx"), ("mila", None), ("12 !", "yy")], "text string, lang string")
    model = language_id.train(docs)
    found = [r.p for r in docs.select(language_id.predict(docs, model).alias("p")).collect()]
    assert [p.lang_pred for p in found] == ["xx"] * 9 + ["yy"] * 9 + ["und", "xx", "und"]
    assert language_id.keep_identified(docs, model).count() == 19
    assert language_id.keep_identified(docs, language_id.train(docs.limit(0))).count() == 19


def der(tag, body):
    size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
    return bytes([tag]) + size + body


def test_secrets_are_confirmed_by_structure(spark):
    key = der(0x30, der(2, b"\0") + der(0x30, der(6, b"*\x86H")) + der(4, bytes(200)))
    header = base64.urlsafe_b64encode(json.dumps({"alg": "none"}).encode()).decode().rstrip("=")
    found = lambda text: [s[0] for s in secret_scan.find_secrets(text)]
    assert found(base64.b64encode(key).decode()) == ["private_key"]
    assert found(base64.b64encode(key[:100]).decode()) == []
    assert found(f"x {header}.e30xxx.sig") == ["signed_token"]
    assert found("secret=token:abcdefgh") == [] and found("PassWord = 'abcdef'") == ["assign"]
    docs = documents(spark, ["é password=abcdef!", None, "", "plain"])
    assert [r.text for r in secret_scan.redact_secrets(docs).collect()] == ["é [secret]!", None, "", "plain"]


def test_private_keys_are_found_however_their_lines_are_parted():
    # Made-up keys: the structure of real ones around zeros or counted bytes.
    text = lambda data: len(data).to_bytes(4, "big") + data
    openssh = b"openssh-key-v1\0" + text(b"none") + text(b"none") + text(b"") + b"\0\0\0\1" + text(bytes(51)) + text(bytes(range(136)))
    keys = [der(0x30, der(2, b"\0") + der(0x30, der(6, b"*\x86H")) + der(4, bytes(size))) for size in (170, 171, 172, 1200)]
    for key in [*keys, openssh]:
        code = base64.b64encode(key).decode()
        lines = [code[k : k + 64] for k in range(0, len(code), 64)]
        for end in ("", "\n", "\r\n", "\\n", "\\r\\n", "\\\\n", "\n    ", "\r\n\t", " ", "  \n"):
            body = end.join(lines)
            for before, after in ((f"-----BEGIN PRIVATE KEY-----{end}", f"{end}-----END PRIVATE KEY-----"), ("key: ", " and more words"), (f"{'MA' * 30} ", f" {body}")):
                whole = before + body + after
                spans = [whole[a:b] for kind, a, b in secret_scan.find_secrets(whole) if kind == "private_key"]
                assert spans == [body] * whole.count(body)


def test_benchmark_passages_with_replaced_words(spark):
    items = [prose(30) for _ in range(5)]
    changed = items[1].split()
    changed[6] = changed[15] = changed[24] = "other"
    texts = [prose(40) + " " + items[0].upper() + ", " + prose(9), " ".join(changed), " ".join(items[2].split()[:8]), prose(100), None, ""]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "short one")], "item_id long, text string")
    docs = documents(spark, texts)
    for seeds in (decontaminate.Seeds(), decontaminate.Seeds(pass_bytes=300)):
        found = {(r.doc_id, r.item_id, r.equal_words) for r in decontaminate.contaminated(docs, benchmark, seeds).collect()}
        assert found == {(0, 0, 30), (1, 1, 27)}
        left = decontaminate.drop_contaminated(docs, benchmark, seeds)
        assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 3, 4, 5]


def test_short_items_and_all_passages_of_an_item(spark):
    question, phrase, long = prose(9), prose(3), prose(120).split()
    benchmark = spark.createDataFrame([(1, question), (2, phrase), (3, " ".join(long))], "item_id long, text string")
    texts = [
        f"{prose(20)}\n{question.upper()}? {prose(5)}", " ".join(question.split()[:8]), phrase, f"before {phrase}", question.replace(" ", "  "),
        " ".join([*long[:40], *prose(40).split(), *long[80:]]), " ".join([*long[80:], *prose(7).split(), *long[:40]]),
    ]
    found = sorted(tuple(r) for r in decontaminate.contaminated(documents(spark, texts), benchmark).collect())
    assert [(r[0], r[1]) for r in found] == [(0, 1), (2, 2), (4, 1), (5, 3), (5, 3), (6, 3), (6, 3)]
    assert [r[2:] for r in found[:3]] == [(20, 29, 9), (0, 3, 3), (0, 9, 9)]
    assert all(min(abs(r.start - e) for e in (0, 47, 80)) < 3 for r in [range(f[2], f[3]) for f in found[3:]])
