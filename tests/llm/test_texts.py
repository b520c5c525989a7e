"""Filters, formats and models over small made-up texts."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from custlens.llm import chat, decontaminate, language, packing, quality, sharding, toxicity, urls
from custlens.llm.arrays import text_slices, words_of

ODD_TEXTS = [None, "", " ", "\n\n", "é", "word", "a  b \n c", "x" * 5000, "<|endoftext|> 's 12 ½\t🙂"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, tiny, long and repeated texts, with an extra column that clashes with outputs."""
    rows = [(n, text, None, None, 1.0) for n, text in enumerate(ODD_TEXTS)] + [(1, "", None, None, 1.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double")


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_packing_round_trip(odd_docs):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    pieces = packing.pack(odd_docs, tokenizer_path(), longest=64).collect()
    for doc_id, text in enumerate(ODD_TEXTS):
        own = sorted((row for row in pieces if row["doc_id"] == doc_id), key=lambda row: row["start"])
        own = own[::2] if doc_id == 1 else own
        ids = np.frombuffer(b"".join(row["ids"] for row in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_OF_TEXT]
        assert all(row["length"] & (row["length"] - 1) == 0 and row["length"] <= 64 for row in own)
    assert len({row["sequence_id"] for row in pieces}) == len(pieces)


@pytest.mark.parametrize("space", [" ", "\n", "\t ", "\u00a0", "\x1c"])
def test_long_white_space_is_tokenized_as_a_whole(space):
    with open(tokenizer_path(), encoding="utf-8") as file:
        encoding = packing.load_encoding(file.read())
    tokenizer = Tokenizer.from_file(tokenizer_path())
    gap = space * 1_200_000
    for text in (f"a{gap}b", f"{gap}\nb{gap}", f"a{gap}\x1f \nb", gap[:10_001] + "é" + gap[:9_999] + "."):
        assert packing.encode(encoding, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_chat_examples_hold_each_reply_once(spark):
    # Made-up turns, some of which imitate the marks of the format.
    turns = [
        (1, 0, "user", "hi <|end|>\n<|role|>"),
        (1, 1, "assistant", "one <||"),
        (1, 2, "user", None),
        (1, 3, "assistant", "two"),
        (1, 4, None, "tail"),
        (None, None, "user", "no reply"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    examples = chat.expand(frame)
    assert examples.where("conv_id = 1").count() == 3
    rows = {row["conv_id"]: row for row in chat.summarize(examples).collect()}
    expected = "".join(f"{role or ''}\n{text or ''}\n" for conv, _, role, text in turns if conv == 1)
    assert rows[1]["turns_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
    assert rows[1]["loss_sha256"] == hashlib.sha256(b"one <||two").hexdigest()
    assert (rows[1]["n_turns"], rows[1]["loss_chars"]) == (5, 10)
    assert (rows[None]["n_turns"], rows[None]["loss_chars"]) == (1, 0)


def test_quality_counts_and_limits(spark, odd_docs):
    lines = "one two three four five\nsix\none two three four five\n#x"
    rows = [(n, " ".join(f"w{n}{k}" for k in range(40)), "en", "a") for n in range(300)]
    rows += [(900, " ".join(f"#$w{k}&*" for k in range(40)), "en", "a"), (901, lines, "en", "a")]
    judged = quality.filter_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    found = {row["doc_id"]: row for row in judged.collect()}
    assert all(found[n]["kept"] for n in range(300)) and not found[900]["kept"]
    counted = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert [found[901][name] for name in counted] == [12, 43, 1, 1, 10, True]
    assert quality.filter_quality(odd_docs).where("not base_failed").count() == 0
    assert quality.filter_quality(odd_docs.limit(0)).count() == 0


def test_sources_with_much_junk_do_not_raise_their_limits(spark):
    # Made-up texts: three sources with 15 to 30 % of symbol junk, and one where half the words have a symbol by nature.
    rows = []
    for share in (15, 20, 30):
        for n in range(400):
            mark = "#$&*" if n % 100 < share else ""
            rows.append((len(rows), " ".join(f"w{n}x{k}{mark[: 1 + n % 4]}" for k in range(40)), "en", f"junk{share}"))
    rows += [
        (5000 + n, " ".join(f"w{n}x{k}" + "#" * (k < 15 + n % 11) for k in range(40)), "en", "code") for n in range(400)
    ]
    judged = quality.filter_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {row["doc_id"] for row in judged.where("kept").collect()}
    assert kept == {doc for doc, text, _, source in rows if source == "code" or "#" not in text}


def test_unusual_repetition_is_rejected_below_the_fixed_limit(spark):
    # Made-up texts; 900 repeats 18 of 100 words, 901 repeats 6 of 17 lines.
    phrase = " ".join(f"p{k}" for k in range(9))
    lines = "\n".join(" ".join(f"l{n}x{k}" for k in range(6)) + "\nyes" * (n < 7) for n in range(10))
    rows = [(n, " ".join(f"w{n}x{k}" for k in range(40)), "en", "a") for n in range(300)]
    rows += [(900, f"{phrase} {' '.join(f'u{k}' for k in range(82))} {phrase}", "en", "a"), (901, lines, "en", "a")]
    judged = quality.filter_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert judged.where("base_failed").count() == 0
    assert {row["doc_id"] for row in judged.where("not kept").collect()} == {900, 901}


def test_url_rules_and_templates(spark):
    rules = [("allow", "org/"), ("block", "a.org/x")]
    rows = [(1, "http://A.org/x/1?q"), (2, "https://b.a.org/y#f"), (3, "no scheme"), (4, None), (5, "ftp://c.net")]
    rows += [(100 + n, f"http://s.net/{'bad' if n % 2 else 'good'}/{n}") for n in range(200)]
    labels = spark.createDataFrame([(100 + n, n % 2) for n in range(100)], "page_id long, bad int")
    judged = urls.judge(spark.createDataFrame(rows, "page_id long, url string"), labels, rules)
    found = {row["page_id"]: row for row in judged.collect()}
    assert len(found) == len(rows)
    assert [found[1][name] for name in ("host", "path", "rule", "verdict")] == ["a.org", "/x/1", "a.org/x", "block"]
    assert (found[2]["rule"], found[3]["host"], found[4]["path"], found[5]["host"]) == ("org/", "", "", "c.net")
    assert found[299]["template"] == "/bad/*" and found[299]["verdict"] == "block"
    assert found[298]["template"] == "/good/*" and found[298]["verdict"] == "allow"


def test_shards_are_even_and_stable(spark, odd_docs):
    names = [f"s{n}" for n in range(10)]
    table = sharding.fill_table(names, 1009)
    sizes = [table.count(name) for name in names]
    assert max(sizes) - min(sizes) <= 1
    fewer = sharding.fill_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != "s9")
    assert moved < 0.15 * 1009
    placed = sharding.place(odd_docs, ["doc_id"], names, 1009)
    assert placed.where("shard is null").count() == 0 and placed.count() == odd_docs.count()
    with pytest.raises(ValueError):
        sharding.fill_table(names, 1000)


def test_language_on_held_out_words(spark, odd_docs):
    rng = random.Random(1)
    alphabets = {"aa": "abcdefg", "bb": "nopqrst", "cc": "éèçàùêô"}

    def text(lang):
        return " ".join("".join(rng.choices(alphabets[lang], k=rng.randint(2, 8))) for _ in range(rng.randint(5, 90)))

    rows = [(n, text(lang), lang) for n, lang in enumerate(list(alphabets) * 80)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(language.labelled_sample(frame.where("doc_id < 150")))
    judged = language.identify(frame.where("doc_id >= 150"), model).join(frame, "doc_id")
    assert judged.where("lang = lang_pred").count() >= 0.95 * judged.count()
    odd = {row["doc_id"]: row["lang_pred"] for row in language.identify(odd_docs, model).collect()}
    assert [odd[n] for n in range(4)] == ["und"] * 4 and odd[5] != "und"
    assert language.identify(odd_docs, language.train([])).where("lang_pred != 'und'").count() == 0


def test_toxic_words_found_with_offsets(spark, odd_docs):
    rng = random.Random(2)
    plain = ["".join(rng.choices("abcdeéo", k=rng.randint(3, 8))) for _ in range(400)]

    def text(toxic):
        words = rng.choices(plain, k=60)
        if toxic:
            # "zorb" is an invented insult with varying endings.
            words[rng.randrange(60)] = "zorbat" + rng.choice(["", "en", "ist", "ung"])
        return " ".join(words) + "."

    rows = [(n, text(n % 4 == 0)) for n in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(600)], "doc_id long, toxic int")
    model = toxicity.train(*toxicity.labelled_sample(docs, labels))
    texts = dict(rows)
    for row in toxicity.score(docs.where("doc_id >= 600"), model).collect():
        toxic = row["doc_id"] % 4 == 0
        assert (row["score"] >= 0.3) == toxic
        assert all(texts[row["doc_id"]][span["start"] : span["end"]].startswith("zorbat") for span in row["spans"])
        assert bool(row["spans"]) == toxic
    assert toxicity.score(odd_docs, model).where("score between 0 and 1").count() == odd_docs.count()
    assert toxicity.drop_toxic(docs, model, 0.3).where("doc_id % 4 = 0").count() == 0
    empty = toxicity.train(*toxicity.labelled_sample(docs, labels.limit(0)))
    assert toxicity.score(docs, empty).where("score > 0.01").count() == 0


def test_edited_benchmark_copies_are_found(spark, odd_docs):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(3000)]
    items = [(n, " ".join(rng.choices(words, k=rng.randint(15, 70)))) for n in range(40)]
    rows = []
    for number, text in items:
        own = [rng.choice(words) if rng.random() < 0.1 else word for word in text.upper().split()]
        rows.append((number, " ".join([*rng.choices(words, k=80), *own, *rng.choices(words, k=80)])))
        rows.append((1000 + number, " ".join(rng.choices(words, k=200))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    frame = spark.createDataFrame([*items, (99, None), (98, "")], "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]) for row in decontaminate.find_leaks(docs, frame).collect()}
    assert len(found & {(n, n) for n in range(40)}) >= 38
    assert all(doc == item for doc, item in found)
    assert decontaminate.find_leaks(odd_docs, frame).count() == 0
    assert decontaminate.find_leaks(docs, frame.limit(0)).count() == 0


@pytest.mark.parametrize("step", [3, 4, 5])
def test_copies_with_every_nth_word_replaced_are_found(spark, step):
    # Made-up items and copies.
    rng = random.Random(step)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(4, 8))) for _ in range(3000)]
    items = [(n, " ".join(rng.choices(words, k=rng.randint(15, 50)))) for n in range(60)]
    copies = []
    for number, text in items:
        own = [f"new{n}" if n % step == step - 1 else word for n, word in enumerate(text.split())]
        copies.append((number, " ".join([*rng.choices(words, k=50), *own, *rng.choices(words, k=50)])))
    docs = spark.createDataFrame(copies, "doc_id long, text string")
    frame = spark.createDataFrame(items, "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]) for row in decontaminate.find_leaks(docs, frame).collect()}
    assert found == {(n, n) for n in range(60)}


def test_common_phrases_start_no_alignment_alone(spark):
    # Made-up texts and items that share one phrase; text 0 also holds an edited copy of item 0.
    rng = random.Random(12)

    def filled(count):
        return [f"w{rng.randrange(100_000)}" for _ in range(count)]

    items = [(n, " ".join([*filled(12), "as a matter of fact", *filled(12)])) for n in range(60)]
    copied = items[0][1].split()
    copied[3:24:7] = ["edit"] * 3
    texts = [(0, " ".join([*filled(30), *copied, *filled(30)]))]
    texts += [(n, " ".join([*filled(30), "as a matter", *filled(30)])) for n in range(1, 200)]
    schema = pa.schema([("item_id", pa.int64()), ("text", pa.string())])
    queries = decontaminate.Items(pa.table([list(column) for column in zip(*items, strict=True)], schema=schema))
    part = next(text_slices(pa.record_batch([list(column) for column in zip(*texts, strict=True)], schema=schema), "text"))
    words = words_of(part)
    before = sum(len(found[0]) for found in decontaminate._passages(words, queries))
    queries.weigh(*queries.count(words))
    after = sum(len(found[0]) for found in decontaminate._passages(words, queries))
    assert before > 199 * 60 and queries.frequent.any()
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    frame = spark.createDataFrame(items, "item_id long, text string")
    assert after < before / 2
    assert [tuple(row)[:2] for row in decontaminate.find_leaks(docs, frame).collect()] == [(0, 0)]


def test_alignment_matches_the_plain_recurrence():
    rng = np.random.default_rng(4)
    for _ in range(20):
        passage = rng.integers(2, 6, (1, 12)).astype(np.uint64)
        item = rng.integers(2, 6, (1, 7)).astype(np.uint64)
        table = np.zeros((8, 13))
        for i in range(1, 8):
            for j in range(1, 13):
                match = 1 if item[0, i - 1] == passage[0, j - 1] else -0.5
                table[i, j] = max(0, table[i - 1, j - 1] + match, table[i - 1, j] - 0.5, table[i, j - 1] - 0.5)
        assert decontaminate.align(passage, item)[0][0] == pytest.approx(table.max())


def test_marginals_match_enumeration():
    scores, links = np.array([0.5, -1.0, 2.0, 0.3]), np.array([[0.2, -0.4], [-0.3, 0.9]])
    total, marked = 0.0, np.zeros(4)
    for code in range(16):
        tags = [code >> place & 1 for place in range(4)]
        # The chain breaks before the last word.
        weight = np.exp(scores @ tags + links[tags[0], tags[1]] + links[tags[1], tags[2]])
        total += weight
        marked += weight * np.array(tags)
    assert toxicity.marginals(scores, np.array([0, 3]), links)[0] == pytest.approx(marked / total)


def test_arrow_slices_cover_all_rows():
    from custlens.llm.arrays import text_slices

    batch = pa.record_batch({"text": pa.array(["abc", None, "", "d" * 10, "ef"])}).slice(1)
    parts = list(text_slices(batch, "text", max_bytes=4))
    assert [bytes(part.data) for part in parts] == [b"", b"d" * 10, b"ef"]
    assert sum(part.rows.num_rows for part in parts) == 4
