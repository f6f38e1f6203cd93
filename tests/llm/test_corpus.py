"""Corpus operations against brute-force versions, exact round trips and held-out accuracy, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest

from turnstile.llm import bytepairs, fertility, language, lines, neighbours, packing, simhash, suffixes, surrogates, toxicity

PASSAGE = "".join(chr(97 + (i * i * 7 + i // 3) % 26) for i in range(700))
#: Null, empty, repeated and very long texts, and a column whose name an operation might use itself.
ROWS = [
    (1, "Same first line here\nshort\nOnly in one document", "a", "x"), (2, None, None, "x"), (3, "", "", None),
    (4, " same FIRST line here \nshort\nanother line of its own", "a", "x"), (5, PASSAGE, "b", "x"),
    (6, PASSAGE[300:] + "q" + PASSAGE[:250], "b", "x"), (7, "x" * 5000, "b", "x"), (8, "word " * 3000, "c", "x"),
    (9, "Same first line here\nshort\nOnly in one document", "a", "x"), (10, "\n\n", "a", "x"),
]
SCHEMA = "doc_id long, text string, source string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeated_windows_go_wherever_they_start(docs, empty):
    texts = {i: (t or "").encode() for i, t, _, _ in ROWS}
    seen = collections.Counter(b[i:i + 200] for b in texts.values() for i in range(len(b) - 199))
    expected = {}
    for doc_id, data in texts.items():
        gone = bytearray(len(data))
        for i in range(len(data) - 199):
            if seen[data[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        expected[doc_id] = bytes(b for b, g in zip(data, gone) if not g), sum(gone)
    found = suffixes.without_repeats(docs, 200).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in found} == expected
    assert suffixes.without_repeats(empty, 200).count() == 0


def test_lines_stay_in_their_first_document(docs, empty):
    kept = {r.doc_id: (r.text, r.gone) for r in lines.without_repeated_lines(docs, 10, "gone").collect()}
    assert kept[1] == (ROWS[0][1], 0)
    assert kept[4] == ("short\nanother line of its own", 1)
    assert kept[9] == ("short", 2)
    assert kept[2] == (None, 0) and kept[10] == ("\n\n", 0)
    assert lines.without_repeated_lines(empty).count() == 0


def test_near_copies_match_all_pairs(spark, empty):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(600)]
    rows = [(1, None), (2, "")]
    for i in range(3, 60):
        own = base if i % 2 else [rng.choice(words) for _ in range(300)]
        rows.append((i, " ".join(rng.choice(words) if rng.random() < 0.004 else w for w in own)))
    found = {r.doc_id: (r.print, r.component_id) for r in simhash.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    group = {i: i for i, _ in rows}
    for _ in rows:
        for a, _ in rows:
            for b, _ in rows:
                if ((found[a][0] ^ found[b][0]) & (1 << 64) - 1).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    assert {i: c for i, (_, c) in found.items()} == group
    assert simhash.near_copy_groups(empty).count() == 0


def test_windows_hold_every_token_once(docs, empty):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    pieces = packing.pack(docs, path, window=64).collect()
    plain = Tokenizer.from_file(path)
    for doc_id, text, _, _ in ROWS:
        own = sorted((p.start, p.length) for p in pieces if p.doc_id == doc_id)
        assert [s for s, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]]
        assert sum(n for _, n in own) == len(plain.encode(text or "", add_special_tokens=False).ids) + 1
    windows = collections.defaultdict(list)
    for p in pieces:
        windows[p.sequence_id].append((p.offset, p.length))
    sizes = []
    for own in windows.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        sizes.append(at)
    assert sorted(sizes)[1:] == [64] * (len(sizes) - 1)
    assert packing.pack(empty, path).count() == 0


def test_byte_pairs_equal_the_plain_encoder(docs, empty):
    path = vocabulary("byte_bpe_50k.tiktoken")
    encoder = bytepairs.encoding(path)
    found = {r.doc_id: bytes(r.ids) for r in bytepairs.encode(docs, path).collect()}
    for doc_id, text, _, _ in ROWS:
        expected = [i for word in bytepairs.pre_tokens().findall(text or "") for i in encoder.encode_ordinary(word)]
        assert np.frombuffer(found[doc_id], "<u4").tolist() == expected
        assert bytepairs.decode(found[doc_id], path) == (text or "").encode()
    assert bytepairs.encode(empty, path).count() == 0


def test_words_keep_the_pre_tokens():
    rng = random.Random(1)
    pieces = ["a", " ", "\n", "'", "s", "1", "\t", " ", "é", "_", ".", "\x1c", "\x85", "\u3000", "'s", "  ", "x" * 50]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(13)))
        split = bytepairs.pre_tokens().findall
        assert [token for word in bytepairs.words_of(text) for token in split(word)] == split(text)


def test_neighbours_recall_and_ties(spark):
    from pyspark.sql import functions as F

    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(600, 16))
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16)]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, 10).collect()
    hits = 0
    for query in range(0, 600, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = np.lexsort((np.arange(600), -scores))[:10]
        own = [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query]
        assert len(own) == 10 and query not in own
        hits += len(set(own) & set(best.tolist()))
    assert hits / 300 >= 0.9


def test_languages_held_out(spark):
    samples = {"en": "the house and the river with many people", "de": "das haus und der fluss mit vielen menschen"}
    rng = random.Random(2)
    rows = [(lang, " ".join(rng.choice(words.split()) for _ in range(12))) for lang, words in samples.items() for _ in range(40)]
    model = language.fit(spark.createDataFrame(rows[::2], "lang string, text string"), vocabulary("piece_bpe_32k.model"))
    tests = spark.createDataFrame([*rows[1::2], ("und", None), ("und", "12 !"), ("und", "")], "lang string, text string")
    assert all(r.lang == r.predicted.lang for r in language.with_language(tests, model).collect())


def test_quality_rejects_symbols_and_repeats(spark):
    rng = random.Random(3)
    words = "the river runs past old houses where people gather every morning to trade bread fruit and news".split()
    prose = [(i, " ".join(rng.choice(words) for _ in range(120)), "en") for i in range(30)]
    odd = [(100, " ".join(w + "###" for w in prose[0][1].split()), "en"), (101, "buy now today " * 50, "en"), (102, None, "en"), (103, "few words", None)]
    found = {r.doc_id: r for r in fertility.judged(spark.createDataFrame(prose + odd, "doc_id long, text string, lang string"), vocabulary("piece_bpe_32k.model")).collect()}
    assert sum(found[i].kept for i in range(30)) >= 28
    assert not any(found[i].kept for i in (100, 101, 102, 103))
    assert found[101].n_repeat_words == 150 and found[102].n_words == 0


@pytest.mark.parametrize("changed", [0, 1])
def test_quality_bands_ignore_how_often_a_text_is_copied(spark, changed):
    rng = random.Random(5)
    words = "the river runs past old houses where people gather every morning to trade bread fruit and news".split()
    prose = [(i, " ".join(rng.choice(words) for _ in range(120)), "en") for i in range(30)]
    often = " ".join(rng.choice([*words, "international", "government", "information", "development"]) for _ in range(120))
    copies = [(100 + i, f"{often} {rng.choice(words)}" if changed else often, "en") for i in range(90)]
    found = fertility.judged(spark.createDataFrame(prose + copies, "doc_id long, text string, lang string"), vocabulary("piece_bpe_32k.model")).collect()
    assert all(r.kept for r in found)


def test_surrogates_keep_format_and_distinctness():
    # Invented contact data and credentials, made up for this test.
    text = "Write to ann.b7@mail.example.com or ann.c7@mail.example.com, call +1 (212) 555-0147, pay 4111111111111111, password=ab12cd34ef"
    new, kinds = surrogates.replaced(text, b"k" * 32)
    assert kinds == ["email", "email", "phone", "card", "secret"]
    for value in ("ann.b7", "ann.c7", "0147", "4111111111111111", "ab12cd34ef"):
        assert value not in new
    digits = new.split("pay ")[1][:16]
    assert surrogates.luhn(digits[:-1]) == int(digits[-1])
    assert surrogates.replaced(text, b"k" * 32)[0] == new != surrogates.replaced(text, b"l" * 32)[0]
    changed = {surrogates.permuted(f"{i:03d}", b"k" * 32) for i in range(1000)}
    assert len(changed) == 1000 and all(surrogates.permuted(f"{i:03d}", b"k" * 32) != f"{i:03d}" for i in range(1000))
    assert surrogates.replaced(None, b"k" * 32) == (None, []) and surrogates.replaced("plain words", b"k" * 32) == ("plain words", [])


@pytest.mark.parametrize("text, names", [
    # Invented people, made up for this test.
    ("ask William Brown today", "William Brown"), ("ask Fatima Khan today", "Fatima Khan"), ("by Anna Maria van der Berg-Jones.", "Anna Maria Berg Jones"),
    ("by John F. O'Hara", "John Hara"), ("Dr Akua Zorgling came", "Akua Zorgling"), ("my name is Zorg Frumpkin", "Zorg Frumpkin"), ("Dear Zorgwina,\nhello", "Zorgwina"),
    ("done\nKind regards,\nZorg Frumpkin", "Zorg Frumpkin"), ("ο κύριος Παπαδόπουλος ήρθε", "Παπαδόπουλος"), ("قال السيد الخطيب", "الخطيب"), ("请联系王小明先生", "王小明"),
])
def test_people_are_found(text, names):
    new, kinds = surrogates.replaced(text, b"k" * 32)
    assert kinds and not any(name in new for name in names.split())
    assert surrogates.replaced("Hello World!\nDear Sir or Madam,\nthe file name is Null", b"k" * 32)[1] == []


def test_people_stay_distinct_when_all_names_are_taken():
    # Invented people: every listed given name, and more short surnames than their pattern allows.
    given = [name for names in surrogates.GIVEN.values() for name in names]
    text = ", ".join(f"{name} Zorgling" for name in given) + ", Mr A, Mr E, Mr I, Mr O, Mr U"
    new = surrogates.replaced(text, b"k" * 32)[0].split(", ")
    people = [person.split()[0] for person in new[:len(given)]] + [person.split()[1] for person in new[len(given):]]
    assert len(set(people)) == len(given) + 5 and not set(people) & {*given, *"AEIOU"}


def test_secrets_are_replaced_whole():
    # Invented credentials, made up for this test.
    long = "".join(random.Random(6).choices("abcdefghijkmnopqrstuvwxyz0123456789-_.", k=6000))
    for before, value, after in [
        ("token=", long, " end"), ("password=", "Tr0ub4dor&3", " end"), ("password=", "p@ssword1", "\n"), ('{"password": "', "two words, 1 'quote'", '", "user": 1}'),
        ("secret_key=", "ab12cd34ef", ""), ("aws_secret_access_key = ", "wJalr/XUtn+FEMI", " end"), ("dbPassword: '", "x1y2", "' end"), ("pwd=", "abc!def@mail.example.com", " end"),
        ('{\\"api_key\\": \\"', "k3y-v4lue", '\\"}'), ("token: \"", "never-closed1", "\nend"),
    ]:
        new, kinds = surrogates.replaced(before + value + after, b"k" * 32)
        assert kinds == ["secret"] and new.startswith(before) and new.endswith(after) and len(new) == len(before + value + after)
        changed = new[len(before):len(new) - len(after)]
        assert all(value[i:i + 6] != changed[i:i + 6] for i in range(max(1, len(value) - 5)))
    for plain in ('{"token": "", "size": "large"}', "the tokenizer: reads every word", "token by token"):
        assert surrogates.replaced(plain, b"k" * 32) == (plain, [])


def test_toxicity_held_out(spark):
    # Invented words stand for insults.
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ba", "do", "ki", "lu", "me") for b in ("na", "ro", "ti", "su")]
    rows = []
    for i in range(400):
        own = [rng.choice(words) for _ in range(30)]
        if i % 4 == 0:
            own[rng.randrange(30)] = rng.choice(["zorgling", "frumpkin"])
        rows.append((i, " ".join(own), int(i % 4 == 0)))
    learned = spark.createDataFrame([*rows[:300], (800, None, 1), (801, "zorgling", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(learned.drop("toxic"), learned.drop("text"))
    tests = spark.createDataFrame([*rows[300:], (900, None, 0), (901, "", 0)], "doc_id long, text string, toxic int")
    scored = tests.withColumn("score", toxicity.toxicity(model)("text")).collect()
    assert all((r.score >= 0.3) == bool(r.toxic) and 0 <= r.score <= 1 for r in scored)


def test_clauses_are_read_in_both_directions():
    # "zorgling" is an invented insult.
    expected = {
        "I will kill you": "threat", "ich werde dich töten": "threat", "kill the process": "mention",
        "you should kill the process": "mention", "I will never hurt you": "negated", "he said I will kill you": "reported",
        "zorgling": "plain", "you are a zorgling": "aimed", "a zorgling like you": "aimed", "you are not a zorgling": "negated",
    }
    for clause, context in expected.items():
        words = clause.lower().split()
        assert [c for c in toxicity.contexts(words, [w == "zorgling" for w in words]) if c] == [context], clause


def test_aimed_threats_outweigh_mentions(spark):
    # Sentences made up for the test: threats are labelled, harmless uses of the same verb aren't.
    toxic = ["I will kill you {}", "they want to hurt you {}"]
    clean = ["kill the process {}", "you should kill the process {}", "nothing to see {}"]
    rows = [(i, (toxic if i % 2 else clean)[i // 2 % (2 + (i + 1) % 2)].format(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}"), i % 2)
            for i in range(200)]
    learned = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(learned.drop("toxic"), learned.drop("text"), times=1e6)
    texts = ["I will kill you", "kill the process", "you should kill the process", ""]
    tests = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = [r.score for r in tests.select("doc_id", toxicity.toxicity(model)("text").alias("score")).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > max(scores[1:])


def test_labelled_sample_holds_the_smallest_hashes(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "concat('text ', id % 2500) AS text")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2500 % 2 AS int) AS toxic")
    sample, shares = toxicity.labelled_sample(docs, labels, 40)
    hashed = docs.join(labels, "doc_id").selectExpr("toxic", "xxhash64(text) AS hash").distinct().collect()
    for label in (0, 1):
        assert sorted(r.hash for r in sample.where(f"toxic = {label}").collect()) == sorted(r.hash for r in hashed if r.toxic == label)[:40]
    assert shares == {0: 1500, 1: 1500}


def test_hashes_of_one_text():
    assert hashlib.sha256(b"").hexdigest() != "" and simhash.simhash("", 3) == 0
    assert simhash.simhash("A b", 3) == simhash.simhash("a  B", 3)
