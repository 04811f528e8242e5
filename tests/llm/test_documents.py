"""Operators on documents against plain restatements, on small rows that hold odd cases. All texts are made up."""

import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from shelfwise.llm import components, packing, passages, quality, simhash, toxicity

ODD_TEXTS = [None, "", " \n\t", "one", "a b", "a b c\x0bd", "Repeat this line\nRepeat this line\n\nRepeat this line",
             "x y z " * 40, "w " * 3000, "Ünï cödé ### $$ <tag> | 100%", " ".join(f"w{i % 37}" for i in range(400))]


def documents(spark, texts, **more):
    rows = [(i, t, "en", "made-up", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures_equal_plain_counts(spark):
    rows = quality.measure(documents(spark, ODD_TEXTS)).select("row.*", "*").collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        words = words_of(row["text"])
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        lines = [line for line in (row["text"] or "").split("\n") if words_of(line)]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", row["text"] or ""))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(covered)
        assert row["base_failed"] == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (row["kept"] and row["base_failed"])


def test_quality_keeps_prose_and_its_columns(spark):
    draw = random.Random(3)
    prose = " ".join("".join(draw.choices("aeinorst", k=draw.randint(2, 9))) for _ in range(120))
    docs = documents(spark, [prose, prose + " ### $$$ %%%" * 30, None]).withColumnRenamed("source", "words")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [0]
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_simhash_equals_plain_majority():
    for text in ODD_TEXTS:
        words = [w.encode() for w in words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
        shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.simhash(text, 3) % (1 << 64) == value


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_linked_fingerprints_equal_brute_force(spark, max_bits):
    draw = random.Random(max_bits)
    prints = {draw.getrandbits(64) for _ in range(150)}
    for center in list(prints)[:30]:  # chains of copies
        for _ in range(4):
            center ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, max_bits)))
            prints.add(center)
    crowd = draw.getrandbits(64)  # more alike fingerprints than are compared in pairs
    prints |= {crowd ^ sum(1 << b for b in draw.sample(range(12), draw.randint(0, 4))) for _ in range(200)}
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for i, a in enumerate(prints):
        for b in prints[:i]:
            if ((a ^ b) % (1 << 64)).bit_count() <= max_bits:
                group[root(a)] = root(b)
    hashed = spark.createDataFrame([(i, p) for i, p in enumerate(prints)], "doc_id long, fp long")
    found = {r["doc_id"]: r["component_id"] for r in simhash.group_fingerprints(hashed, max_bits).collect()}
    first = {}
    for i, p in enumerate(prints):
        first.setdefault(root(p), i)
    assert found == {i: first[root(p)] for i, p in enumerate(prints)}


def test_thresholds_follow_the_pigeonhole_rule():
    counts = np.full((64, 64), 250.0)
    np.fill_diagonal(counts, 500.0)
    for n in (1000, 10**7, 10**11):
        parts = simhash.plan_parts(counts, n, 2)
        assert sum(p.threshold for p in parts) == 2 - len(parts) + 1
        assert sorted(b for p in parts for b in p.bits) == list(range(64))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    rows = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    roots = {}
    for row in rows:
        roots.setdefault(row["root"], set()).add(row["node"])
    assert sorted(map(sorted, roots.values())) == [list(range(41)), list(range(100, 160))]
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(300))
    docs = documents(spark, [text, text + " more", None, "", "something else", text])
    docs = docs.unionByName(docs.where("doc_id = 4")).withColumnRenamed("lang", "fp")
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 4]


def test_repeated_passage_is_cut_and_offsets_are_original(spark):
    draw = random.Random(5)

    def prose(n):
        return " ".join("".join(draw.choices("abdeginorstu", k=draw.randint(3, 9))) for _ in range(n))

    passage = prose(90)
    texts = [prose(50) + "\n" + passage + "\n" + prose(40), prose(60) + " " + passage + " " + prose(30), prose(200),
             prose(12) + "\n" + prose(30), None, "", passage.upper()]
    rows = {r["doc_id"]: r for r in passages.remove_repeats(documents(spark, texts)).collect()}
    for i in (0, 2, 3, 4, 5):
        assert rows[i]["text"] == texts[i] and rows[i]["removed_spans"] == []
    for i in (1, 6):
        (span,) = rows[i]["removed_spans"]
        gone = texts[i][span["start"]:span["end"]]
        assert gone.lower() in passage and len(gone.split()) >= 60
        assert " ".join(rows[i]["text"].split()) == " ".join((texts[i][:span["start"]] + texts[i][span["end"]:]).split())


def test_repeated_passages_go_to_the_word(spark):
    draw = random.Random(11)

    def prose(n):
        return ["".join(draw.choices("abdeginorstu", k=draw.randint(4, 9))) for _ in range(n)]

    pasted = [prose(n) for n in (19, 20, 21, 25, 33, 51, 80) for _ in range(4)]
    texts = [" ".join(prose(30) + p + prose(30)) for p in pasted + pasted]
    texts += [" ".join(pasted[9][:12] + prose(9)), "again " * 70, " ".join(prose(24) * 3)]
    rows = sorted(passages.remove_repeats(documents(spark, texts)).collect(), key=lambda r: r["doc_id"])
    first = {}
    for row, text in zip(rows, texts):
        words = text.split()
        gone = set()
        for at in range(len(words) - 19):
            doc, place = first.setdefault(tuple(words[at:at + 20]), (row["doc_id"], at))
            if doc != row["doc_id"] or at >= place + 20:
                gone |= set(range(at, at + 20))
        assert row["text"].split() == [w for i, w in enumerate(words) if i not in gone]
    assert [len(r["text"].split()) for r in rows[len(pasted) + 4:2 * len(pasted)]] == [60] * (len(pasted) - 4)


def test_packing_places_every_token_once(spark):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [*ODD_TEXTS, "a <|endoftext|> b", *(" ".join(f"w{i * k}" for i in range(k)) for k in range(3, 90))]
    rows = packing.pack_sequences(documents(spark, texts), length=128).collect()
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append(r)
    tokens = 0
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        found = sorted(pieces[i], key=lambda r: r["piece"])
        tokens += len(ids)
        assert [r["piece"] for r in found] == list(range(len(found))) and sum(r["length"] for r in found) == len(ids)
        assert all(r["length"] == 128 for r in found[1:])
        for r in found:
            assert r["ids_crc32"] == crc32(ids[r["start"]:r["start"] + r["length"]].tobytes())
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 128
    assert len(sequences) <= -(-tokens // 128) + 1
    assert packing.pack_sequences(documents(spark, ["a"]).limit(0)).count() == 0


def test_local_search_beats_best_fit():
    sizes = np.random.default_rng(1).integers(600, 750, 600)
    bins = packing.pack(sizes, 2048)
    assert np.bincount(bins, sizes).max() <= 2048
    assert packing.fewest_bins(sizes, 2048) <= len(set(bins)) < len(set(packing.best_fit(np.sort(sizes)[::-1], 2048)))


def test_toxicity_learns_pairs_and_scores_odd_texts(spark):
    draw = random.Random(2)
    texts, labels = [], []
    for i in range(900):  # harmless alone, toxic together
        insult, group = draw.random() < 0.5, draw.random() < 0.5
        filler = [f"filler{draw.randint(0, 400)}" for _ in range(12)]
        texts.append(" ".join(filler + ["blockhead"] * insult + ["neighbours"] * group))
        labels.append((i, int(insult and group)))
    docs = documents(spark, texts + [None, ""])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([*labels, (900, None)], "doc_id long, toxic int"))
    rows = docs.select("doc_id", toxicity.held_out().alias("held"), toxicity.toxicity(model).alias("score")).collect()
    judged = [(r["score"] >= 0.5) == labels[r["doc_id"]][1] for r in rows if r["held"] and r["doc_id"] < 900]
    assert len(judged) > 200 and np.mean(judged) > 0.97
    assert all(0 <= r["score"] < 0.7 for r in rows if r["doc_id"] >= 900)
    nothing = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.where(toxicity.toxicity(nothing) > 0.01).count() == 0


@pytest.mark.parametrize("exact", [False, True])
def test_repeats_equal_a_plain_search(spark, exact):
    draw = random.Random(5)
    words = ["Aa", "aa", "b,", "c.", "ß"]
    base = [draw.choices(words, k=draw.randint(25, 60)) for _ in range(12)]
    texts = [None, "", "one"]
    for _ in range(90):
        parts = [draw.choice(base)[draw.randint(0, 8):][:draw.randint(15, 50)] if draw.random() < 0.6 else draw.choices(words, k=draw.randint(1, 30)) for _ in range(4)]
        texts.append("".join(w + draw.choice([" ", "  ", "\n", " " if exact else "\t"]) for part in parts for w in part))
    texts += texts[10:20] + ["again " * 70, " " + " ".join(base[0])]
    rows = [(None if i == 40 else (i * 7) % 121 - 50, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS places", "'x' AS removed_spans")
    found = {r["doc_id"]: r for r in passages.remove_repeats(docs, exact=exact).collect()}
    assert len(found) == len(rows)
    seen = {}
    for number, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        spans = [m.span() for m in re.finditer(r"\S+" if exact else r"[^\x20\x09-\x0D]+", text or "")]
        said = [text[a:b] if exact else text[a:b].lower() for a, b in spans]
        gone = set()
        for at in range(len(said) - 19):
            doc, place = seen.setdefault(tuple(said[at:at + 20]), (number, at))
            if doc != number or at >= place + 20:
                gone |= set(range(at, at + 20))
        runs = [i for i in sorted(gone) if i - 1 not in gone]
        cut = []
        for first in runs:
            end = next(i for i in range(first, len(spans) + 1) if i not in gone)
            cut.append((spans[first][0], (spans[end][0] if end < len(spans) else len(text)) if exact else spans[end - 1][1]))
        row = found[number]
        assert [tuple(s) for s in row["removed_spans"]] == cut
        if exact:
            assert row["text"] == (text and "".join(c for i, c in enumerate(text) if not any(a <= i < b for a, b in cut)))
        elif text is not None:
            assert row["text"].split() == [text[a:b] for i, (a, b) in enumerate(spans) if i not in gone]


def test_no_documents_hold_no_repeats(spark):
    assert passages.remove_repeats(documents(spark, ["a"]).limit(0)).count() == 0


@pytest.mark.parametrize("text", ["ab" + " " * 60_000 + "cd", "\n" * 60_001 + "x", " " * 1_200_000, "x\n" + "\t" * 70_000 + " ."])
def test_long_blanks_are_tokenised(text):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert packing.token_ids(text, folder).tolist() == [*plain.encode(text, add_special_tokens=False).ids, 0]
